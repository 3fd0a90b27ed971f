SELECT state, reporting_period, reporting_year_start, reporting_year_end, abs_reference_year,
       count(DISTINCT facility_name) AS facility_count,
       count(DISTINCT reporting_entity) AS reporting_entity_count,
       coalesce(sum(electricity_production_mwh), 0) AS electricity_production_mwh,
       coalesce(sum(electricity_production_gj), 0) AS electricity_production_gj,
       coalesce(sum(total_scope_1_emissions_t_co2_e), 0) AS total_scope_1_emissions_t_co2_e,
       coalesce(sum(total_scope_2_emissions_t_co2_e), 0) AS total_scope_2_emissions_t_co2_e,
       coalesce(sum(total_emissions_t_co2_e), 0) AS total_emissions_t_co2_e,
       coalesce(sum(total_emissions_t_co2_e), 0) / nullif(sum(electricity_production_mwh), 0)
           AS emissions_intensity_t_co2_e_per_mwh
FROM clean_facilities
GROUP BY ALL
