SELECT 'dim_state' AS table_name, count(*) AS row_count FROM dim_state
UNION ALL SELECT 'dim_reporting_period', count(*) FROM dim_reporting_period
UNION ALL SELECT 'dim_abs_measure', count(*) FROM dim_abs_measure
UNION ALL SELECT 'dim_reporting_entity', count(*) FROM dim_reporting_entity
UNION ALL SELECT 'dim_facility', count(*) FROM dim_facility
UNION ALL SELECT 'dim_power_station', count(*) FROM dim_power_station
UNION ALL SELECT 'bridge_facility_power_station', count(*) FROM bridge_facility_power_station
UNION ALL SELECT 'fact_nger_facility_year', count(*) FROM fact_nger_facility_year
UNION ALL SELECT 'fact_facility_location', count(*) FROM fact_facility_location
UNION ALL SELECT 'fact_abs_state_measure', count(*) FROM fact_abs_state_measure
UNION ALL SELECT 'fact_state_year_summary', count(*) FROM fact_state_year_summary
