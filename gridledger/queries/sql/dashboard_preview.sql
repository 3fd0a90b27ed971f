SELECT (row_number() OVER (ORDER BY state, reporting_year_start))::INTEGER AS list_position, *
FROM vw_state_year_dashboard
QUALIFY list_position <= 20
