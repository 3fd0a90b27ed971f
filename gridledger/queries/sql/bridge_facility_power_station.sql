SELECT facility_id, power_station_id, facility_match_method,
       'matched' AS facility_match_status,
       true AS facility_match_found,
       true AS matched_is_renewable_power_station
FROM match_cascade
JOIN clean_facilities USING (report_id)
JOIN dim_facility USING (facility_name_key, state)
JOIN dim_power_station ON accreditation_code = matched_accreditation_code
GROUP BY ALL
