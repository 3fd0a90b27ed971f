SELECT coalesce(state, '(all)') AS state,
       coalesce(reporting_period, '(all)') AS reporting_period,
       coalesce(primary_fuel_family, '(all)') AS primary_fuel_family,
       count(*) AS row_count,
       coalesce(sum(mwh), 0) AS electricity_production_mwh,
       coalesce(sum(tonnes), 0) AS total_emissions_t_co2_e,
       coalesce(sum(mwh) FILTER (is_renewable), 0) / nullif(sum(mwh), 0) AS renewable_share,
       coalesce(sum(tonnes), 0) / nullif(sum(mwh), 0) AS intensity
FROM (
    SELECT *, electricity_production_mwh AS mwh, total_emissions_t_co2_e AS tonnes,
           primary_fuel_family IN ('solar', 'wind', 'hydro', 'bioenergy') AS is_renewable
    FROM clean_facilities
) AS line
GROUP BY CUBE (line.state, line.reporting_period, line.primary_fuel_family)
HAVING count(*) > 0
