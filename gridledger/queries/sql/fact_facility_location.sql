SELECT facility_id, state_id,
       avg(COLUMNS(['latitude', 'longitude'])),
       'POINT (' || avg(longitude) || ' ' || avg(latitude) || ')' AS geom_point,
       max(COLUMNS('^facility_match_(method|status)')),
       max(matched_accreditation_code) AS matched_accreditation_code,
       bool_or(facility_match_found) AS matched_is_renewable_power_station
FROM dim_facility
NATURAL JOIN dim_state
JOIN geocode_facilities USING (facility_name_key, state)
GROUP BY facility_id, state_id
