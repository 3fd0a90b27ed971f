SELECT * EXCLUDE (update_id, changed_at, withdrawn)
FROM clean_station_versions
WHERE register_id IS NOT NULL
