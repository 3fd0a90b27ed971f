WITH cores AS (
    SELECT DISTINCT state, power_station_name_core AS core FROM clean_stations
), grams AS (
    SELECT DISTINCT state, core, substr(core, unnest(range(1, length(core) - 1)), 3) AS gram
    FROM cores
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY state, core) AS size FROM grams
)
SELECT state, a.core AS core_a, b.core AS core_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a JOIN sized AS b USING (state, gram)
WHERE a.core < b.core
GROUP BY state, a.core, b.core, a.size, b.size
HAVING similarity >= 0.7
