SELECT raw_name, exact AS name_key
FROM name_keys
WHERE raw_name IN (
    SELECT facility_name FROM facility_reports UNION SELECT power_station_name FROM station_register
)
