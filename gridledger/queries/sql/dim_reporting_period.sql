SELECT dense_rank() OVER (ORDER BY reporting_year_start) AS reporting_period_id, *
FROM reporting_periods SEMI JOIN clean_facilities USING (reporting_period)
