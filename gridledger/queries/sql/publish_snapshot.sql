SELECT table_name, size AS old_row_count, size AS new_row_count,
       if(table_name = 'consolidated_facility_year', 'latitude,longitude', NULL) AS added_columns
FROM (
    SELECT 'nger_facilities' AS table_name, count(*) AS size FROM clean_facilities
    UNION ALL SELECT 'cer_power_stations', count(*) FROM clean_stations
    UNION ALL SELECT 'abs_state_measures', count(*) FROM clean_measures
    UNION ALL SELECT 'abs_measure_coverage', count(*) FROM measure_coverage
    UNION ALL SELECT 'consolidated_facility_year', count(*) FROM consolidated_facility_year
    UNION ALL SELECT 'integrated_state_year', count(*) FROM integrated_state_year
)
