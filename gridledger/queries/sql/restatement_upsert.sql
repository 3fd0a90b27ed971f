SELECT reporting_period, state, facility_name_key, reporting_entity_key,
       report_id, landed_at, source_file,
       COLUMNS('^(electricity|total|emission)_'),
       count(*) OVER versions AS version_count
FROM landed_facilities
WHERE facility_name_key <> '' AND reporting_entity_key <> ''
WINDOW versions AS (PARTITION BY reporting_period, state, facility_name_key, reporting_entity_key)
QUALIFY 1 = row_number() OVER (versions ORDER BY landed_at DESC, report_id DESC)
