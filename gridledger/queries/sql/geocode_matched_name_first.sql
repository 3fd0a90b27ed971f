WITH asked AS (
    SELECT report_id, 'station' AS name_used,
           unnest([-2, -1]) AS step,
           unnest([full_name, short_name]) || ', ' || coalesce(state_name, state) || ', Australia'
               AS query_text
    FROM clean_facilities
    JOIN match_cascade USING (report_id)
    JOIN place_names ON matched_power_station_name = full_name
    LEFT JOIN state_codes USING (state)
    UNION ALL
    SELECT report_id, 'facility', query_rank, query_text
    FROM clean_facilities JOIN geocode_queries USING (facility_name, state)
), winners AS (
    SELECT report_id, name_used, query_text, latitude, longitude
    FROM asked JOIN geocode_cache_merge USING (query_text)
    WHERE latitude IS NOT NULL
    QUALIFY step = min(step) OVER (PARTITION BY report_id)
)
SELECT * FROM (SELECT report_id FROM clean_facilities) LEFT JOIN winners USING (report_id)
