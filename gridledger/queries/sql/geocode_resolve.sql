WITH winners AS (
    SELECT facility_name, state, query_rank, provider, latitude, longitude
    FROM geocode_queries JOIN geocode_cache_merge USING (query_text)
    WHERE latitude IS NOT NULL
    QUALIFY query_rank = min(query_rank) OVER (PARTITION BY facility_name, state)
)
SELECT *
FROM (SELECT DISTINCT facility_name, state FROM geocode_queries)
LEFT JOIN winners USING (facility_name, state)
