-- Every name in lower case, with "&" and the word "mt" written out.
WITH spellings AS (
    SELECT facility_name AS raw FROM facility_reports
    UNION SELECT power_station_name FROM station_register
    UNION SELECT power_station_name FROM station_updates
    UNION SELECT facility_name FROM match_reviews
), cut AS (
    SELECT raw,
           regexp_extract_all(replace(lower(trimmed), '&', ' and '), '[\pL\pN_]+\.?|[^\pL\pN_]')
               AS pieces
    FROM spellings JOIN trimmed_texts USING (raw)
)
SELECT raw AS raw_name,
       coalesce(array_to_string([if(p IN ('mt', 'mt.'), 'mount', p) FOR p IN pieces], ''), '')
           AS base
FROM cut
