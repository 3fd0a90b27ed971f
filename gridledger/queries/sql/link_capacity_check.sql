SELECT report_id, facility_name, state, primary_fuel_family, facility_match_method,
       matched_accreditation_code,
       CASE WHEN matched_installed_capacity_mw > 0
            THEN electricity_production_mwh / (matched_installed_capacity_mw * 8760)
       END AS capacity_factor,
       CASE WHEN capacity_factor IS NULL THEN 'unknown'
            WHEN capacity_factor > 1 THEN 'impossible'
            WHEN capacity_factor > 0.4 AND primary_fuel_family = 'solar' THEN 'doubtful'
            WHEN capacity_factor > 0.65 AND primary_fuel_family = 'wind' THEN 'doubtful'
            ELSE 'plausible' END AS verdict
FROM clean_facilities JOIN match_cascade USING (report_id)
WHERE facility_match_found
