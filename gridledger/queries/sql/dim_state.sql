SELECT dense_rank() OVER (ORDER BY state) AS state_id, state
FROM (
    FROM clean_facilities
    UNION ALL BY NAME FROM clean_stations
    UNION ALL BY NAME FROM clean_measures
)
WHERE state <> ''
GROUP BY state
