SELECT report_id, candidate_register_id, matched_accreditation_code, facility_match_method,
       facility_match_status, facility_match_found, matched_is_renewable_power_station
FROM match_cascade
