SELECT facility_match_status,
       count(*) AS row_count,
       (row_number() OVER (ORDER BY count(*) DESC, facility_match_status))::INTEGER
           AS frequency_rank
FROM match_cascade
GROUP BY facility_match_status
