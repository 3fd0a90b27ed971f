WITH latest AS (
    SELECT DISTINCT ON (facility_name_key, state)
           facility_name_key, facility_name_canonical, facility_name_core, facility_name, state,
           row_type, grid_connected, grid, primary_fuel, primary_fuel_family
    FROM clean_facilities
    WHERE facility_name_key <> '' AND state <> ''
    ORDER BY reporting_year_end DESC, facility_name, report_id
)
SELECT dense_rank() OVER (ORDER BY facility_name_key, state) AS facility_id,
       CASE WHEN COLUMNS(*) <> '' THEN COLUMNS(*) END
FROM latest
