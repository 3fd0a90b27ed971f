SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM (
    SELECT consolidated_facility_year.*, latitude, longitude
    FROM consolidated_facility_year LEFT JOIN geocode_resolve USING (facility_name, state)
)
