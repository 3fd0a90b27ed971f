WITH unanswered AS (
    SELECT query_text, count(DISTINCT response_id) AS failed_calls,
           max(requested_at) AS last_failed_at
    FROM geocode_responses
    ANTI JOIN geocode_cache USING (query_text)
    ANTI JOIN (FROM geocode_responses WHERE http_status = 200) AS answered USING (query_text)
    GROUP BY query_text
)
SELECT query_text, count(*) AS facility_count, min(asked.query_rank) AS best_rank, failed_calls,
       last_failed_at
FROM geocode_queries AS asked
JOIN unanswered USING (query_text)
JOIN geocode_resolve AS located USING (facility_name, state)
WHERE located.query_rank IS NULL OR asked.query_rank < located.query_rank
GROUP BY ALL
