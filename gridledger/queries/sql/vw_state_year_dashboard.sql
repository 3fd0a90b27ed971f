SELECT state, reporting_period, reporting_year_start, reporting_year_end, abs_reference_year,
       facility_count, reporting_entity_count, electricity_production_mwh, total_emissions_t_co2_e,
       emissions_intensity_t_co2_e_per_mwh, cumulative_renewable_capacity_mw,
       business_entries_count, business_exits_count, mean_employee_income_aud,
       total_businesses_count
FROM integrated_state_year
WHERE state <> ''
