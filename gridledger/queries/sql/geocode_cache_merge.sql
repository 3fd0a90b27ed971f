SELECT query_text, provider, latitude, longitude, cached_at, false AS is_new FROM geocode_cache
UNION ALL
SELECT query_text, if(latitude IS NULL, NULL, provider), latitude, longitude,
       max(requested_at) OVER (PARTITION BY query_text), true
FROM geocode_response_parse ANTI JOIN geocode_cache USING (query_text)
WHERE query_text IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY query_text
    ORDER BY latitude IS NULL, provider <> 'primary', requested_at, response_id
)
