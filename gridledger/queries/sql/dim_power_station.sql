SELECT row_number() OVER (ORDER BY nullif(accreditation_code, ''), register_id) AS power_station_id,
       CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END
FROM clean_stations
