WITH checks AS (
    SELECT report_id, source_file,
           coalesce(facility_name_key, '') = '' AS no_name,
           coalesce(reporting_entity_key, '') = '' AS no_entity,
           state NOT IN (SELECT state FROM state_codes) AS unknown_state,
           electricity_production_mwh IS NULL OR total_emissions_t_co2_e IS NULL AS no_quantity,
           least(electricity_production_gj, electricity_production_mwh,
                 total_scope_1_emissions_t_co2_e, total_scope_2_emissions_t_co2_e,
                 total_emissions_t_co2_e, emission_intensity_t_co2_e_mwh) < 0 AS negative,
           abs(round(total_scope_1_emissions_t_co2_e + total_scope_2_emissions_t_co2_e
                     - total_emissions_t_co2_e, 3)) > 2 AS scope_sum,
           abs(round(electricity_production_gj - 3.6 * electricity_production_mwh, 3)) > 4
               AS energy_units,
           facility_name_key <> ''
               AND count(*) OVER (PARTITION BY facility_name_key, state, reporting_period) > 1
               AS repeated_key
    FROM clean_facilities
)
SELECT report_id, issue, source_file
FROM checks UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (report_id, source_file))))
WHERE applies
