SELECT nger_row_id, facility_id, reporting_entity_id, state_id, reporting_period_id,
       COLUMNS('^(electricity|total|emission)_'),
       nullif(important_notes, '') AS important_notes,
       nullif(source_file, '') AS source_file
FROM clean_facilities
JOIN dim_facility USING (facility_name_key, state)
JOIN dim_reporting_entity USING (reporting_entity_key)
NATURAL JOIN dim_state
NATURAL JOIN dim_reporting_period
