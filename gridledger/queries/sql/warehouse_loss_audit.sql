SELECT reporting_period,
       CASE WHEN nger_row_id IN (SELECT nger_row_id FROM fact_nger_facility_year) THEN 'loaded'
            WHEN coalesce(facility_name_key, '') = '' THEN 'no_name'
            WHEN state = '' THEN 'no_state'
            ELSE 'no_entity' END AS outcome,
       count(*) AS row_count,
       coalesce(sum(electricity_production_mwh), 0) AS electricity_production_mwh,
       coalesce(sum(total_emissions_t_co2_e), 0) AS total_emissions_t_co2_e
FROM clean_facilities
GROUP BY 1, 2
