SELECT (row_number() OVER (ORDER BY state, facility_name))::INTEGER AS list_position,
       facility_name, state
FROM geocode_resolve
WHERE latitude IS NULL
QUALIFY list_position <= 10
