-- The facilities that have a valid point, with a summary of all their years.
SELECT facility_name, state, latitude, longitude,
       row_number() OVER (ORDER BY state, facility_name) AS place,
       coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes,
       bool_or(primary_fuel_family IN ('coal', 'gas', 'liquid_fuel')) AS is_fossil,
       bool_or(facility_match_status = 'matched') AS is_renewable
FROM geocode_resolve
JOIN clean_facilities USING (facility_name, state)
JOIN match_cascade USING (report_id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY facility_name, state, latitude, longitude
