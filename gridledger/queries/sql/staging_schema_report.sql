WITH profiles AS (
    SELECT 'stg_nger_facility_clean' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM clean_facilities
    UNION ALL BY NAME
    SELECT 'stg_cer_power_stations_clean' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM clean_stations
    UNION ALL BY NAME
    SELECT 'stg_abs_state_measures_clean' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM clean_measures
    UNION ALL BY NAME
    SELECT 'stg_abs_measure_coverage' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM measure_coverage
    UNION ALL BY NAME
    SELECT 'stg_integrated_state_year' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM integrated_state_year
    UNION ALL BY NAME
    SELECT 'stg_facility_geocoded' AS view_name,
           (typeof(first(COLUMNS(*))), count(*), count(nullif(COLUMNS(*)::VARCHAR, ''))) AS '\0'
    FROM geocode_facilities
)
SELECT view_name, column_name,
       lower(profile[1]).replace('varchar', 'string').replace('integer', 'int') AS data_type,
       profile[2] AS row_count,
       profile[2] - profile[3] AS null_count
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (view_name))))
