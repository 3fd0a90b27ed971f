SELECT report_id, facility_name, state, reporting_year_end, primary_fuel_family,
       facility_match_method, facility_match_status, candidate_power_station_name,
       candidate_accreditation_code, candidate_fuel_source, candidate_fuel_family,
       candidate_accreditation_start_year
FROM clean_facilities JOIN match_cascade USING (report_id)
WHERE candidate_register_id IS NOT NULL AND NOT facility_match_found
