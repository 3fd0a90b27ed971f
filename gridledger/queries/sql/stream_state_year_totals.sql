SELECT * FROM state_year_totals
