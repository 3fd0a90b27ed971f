WITH lines AS (
    SELECT facility_name_key, state, count(*) AS year_count,
           covar_pop(total_emissions_t_co2_e, reporting_year_end) / var_pop(reporting_year_end)
               AS per_year,
           avg(total_emissions_t_co2_e) + per_year * (2025 - avg(reporting_year_end)) AS at_2025
    FROM facility_year_over_year
    GROUP BY facility_name_key, state
    HAVING count(*) >= 3
)
SELECT facility_name_key, state, year_count,
       if(abs(per_year) < 0.0001, 0, per_year) AS slope,
       if(at_2025 < 0.0001, 0, at_2025) AS forecast_2025
FROM lines
