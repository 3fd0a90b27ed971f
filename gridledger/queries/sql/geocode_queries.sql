WITH asked AS (
    SELECT facility_name, state,
           unnest([1, 2, 3]) AS step,
           unnest([facility_name || ', ' || coalesce(state_name, state) || ', Australia',
                   short_name || ', ' || coalesce(state_name, state) || ', Australia',
                   short_name || ', Australia']) AS query_text
    FROM (SELECT DISTINCT facility_name, state FROM clean_facilities)
    JOIN place_names ON facility_name = full_name
    LEFT JOIN state_codes USING (state)
)
SELECT facility_name, state,
       (row_number() OVER (PARTITION BY facility_name, state ORDER BY min(step)))::INTEGER
           AS query_rank,
       query_text
FROM asked
WHERE query_text IS NOT NULL
GROUP BY facility_name, state, query_text
