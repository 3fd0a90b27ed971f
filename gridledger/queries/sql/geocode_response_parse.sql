WITH documents AS (
    SELECT DISTINCT *, if(http_status = 200 AND json_valid(body), body, NULL)::JSON AS document
    FROM geocode_responses
), texts AS (
    SELECT *,
           CASE WHEN provider = 'primary' AND (document ->> '$.status') = 'OK'
                THEN [(document -> '$.results[0].geometry.location.lat')::VARCHAR,
                      (document -> '$.results[0].geometry.location.lng')::VARCHAR]
                WHEN provider = 'fallback'
                THEN [trim(document ->> '$[0].lat'), trim(document ->> '$[0].lon')] END AS pair
    FROM documents
), numbers AS (
    SELECT *,
           [TRY_CAST(t AS DOUBLE) FOR t IN pair
            IF regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(t AS DOUBLE))] AS point
    FROM texts
)
SELECT response_id, query_text, provider, requested_at,
       if(len(point) = 2, point[1], NULL) AS latitude,
       point[2] AS longitude
FROM numbers
