SELECT reporting_period,
       count(*) FILTER (landed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00') AS first_load_rows,
       first_load_rows < count(*) AS reloaded,
       count(*) AS row_count,
       coalesce(sum(total_emissions_t_co2_e), 0) AS total_emissions_t_co2_e
FROM landed_facilities
GROUP BY reporting_period
