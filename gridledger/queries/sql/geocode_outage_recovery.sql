WITH offers AS (
    SELECT query_text, provider, latitude, longitude, cached_at AS requested_at, 0 AS response_id,
           if(cached_at < '2026-01-01 00:00:00+00', 1, 3) AS turn
    FROM geocode_cache
    UNION ALL BY NAME
    SELECT *, if(requested_at < '2026-04-04 00:00:00+00' AND query_text NOT IN (
        SELECT query_text FROM geocode_cache WHERE cached_at < '2026-01-01 00:00:00+00'
    ), 2, 4) AS turn
    FROM geocode_response_parse
), hits AS (
    SELECT query_text, provider, latitude, longitude, turn <= 2 AS in_first_run
    FROM offers
    WHERE latitude IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY query_text ORDER BY turn, provider <> 'primary', requested_at, response_id
    )
), winners AS (
    SELECT facility_name, state,
           min(query_rank) FILTER (in_first_run) OVER site AS first_query_rank,
           query_rank, provider, latitude, longitude
    FROM geocode_queries JOIN hits USING (query_text)
    WINDOW site AS (PARTITION BY facility_name, state)
    QUALIFY query_rank = min(query_rank) OVER site
)
SELECT *,
       CASE WHEN query_rank IS NULL THEN 'unlocated'
            WHEN first_query_rank IS NULL THEN 'recovered'
            WHEN query_rank < first_query_rank THEN 'improved'
            ELSE 'kept' END AS outcome
FROM (SELECT DISTINCT facility_name, state FROM geocode_queries)
LEFT JOIN winners USING (facility_name, state)
