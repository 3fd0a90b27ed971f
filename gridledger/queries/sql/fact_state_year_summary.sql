SELECT state_id, reporting_period_id,
       panel.* EXCLUDE (
           state, reporting_period, reporting_year_start, reporting_year_end, abs_reference_year
       )
FROM integrated_state_year AS panel
NATURAL JOIN dim_state
NATURAL JOIN dim_reporting_period
