SELECT query_text, count(*) AS facility_count, min(query_rank) AS best_rank
FROM geocode_queries AS open
ANTI JOIN geocode_cache USING (query_text)
WHERE NOT EXISTS (
    FROM geocode_queries AS better JOIN geocode_cache USING (query_text)
    WHERE better.facility_name = open.facility_name AND better.state = open.state
      AND better.query_rank < open.query_rank AND latitude IS NOT NULL
)
GROUP BY query_text
