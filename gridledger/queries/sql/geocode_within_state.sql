WITH hits AS (
    SELECT facility_name, state, query_rank, provider, latitude, longitude,
           state_name IS NOT NULL AND (
               latitude BETWEEN min_latitude AND max_latitude
               AND longitude BETWEEN min_longitude AND max_longitude
           ) IS NOT TRUE AS is_stray
    FROM geocode_queries
    JOIN geocode_cache_merge USING (query_text)
    LEFT JOIN state_codes USING (state)
    WHERE latitude IS NOT NULL
), winners AS (
    SELECT * EXCLUDE (is_stray) FROM hits WHERE NOT is_stray
    QUALIFY query_rank = min(query_rank) OVER (PARTITION BY facility_name, state)
), strays AS (
    SELECT facility_name, state, count(*) AS stray_answers FROM hits WHERE is_stray GROUP BY ALL
)
SELECT * REPLACE (coalesce(stray_answers, 0) AS stray_answers)
FROM (SELECT DISTINCT facility_name, state FROM geocode_queries)
LEFT JOIN winners USING (facility_name, state)
LEFT JOIN strays USING (facility_name, state)
