SELECT provider,
       to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS call_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       count(latitude) AS hit_count,
       count(latitude) / count(*) AS hit_rate
FROM geocode_response_parse
JOIN (SELECT DISTINCT response_id, http_status FROM geocode_responses) USING (response_id)
GROUP BY ALL
