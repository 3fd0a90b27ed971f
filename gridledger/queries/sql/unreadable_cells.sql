WITH numeric_cells AS (
    SELECT 'facility_reports' AS table_name, column_name, cell
    FROM facility_reports
    UNPIVOT (cell FOR column_name IN (COLUMNS('^(electricity|total|emission)_')))
    UNION ALL
    SELECT 'station_register', column_name, cell
    FROM station_register UNPIVOT (cell FOR column_name IN (installed_capacity, baseline_mwh))
    UNION ALL
    SELECT 'state_measures', column_name, cell
    FROM state_measures UNPIVOT (cell FOR column_name IN (COLUMNS('^y20(1[5-9]|2[0-4])')))
), lost AS (
    FROM numeric_cells ANTI JOIN cell_numbers USING (cell)
    UNION ALL
    SELECT 'station_register', 'accreditation_start_date', line.accreditation_start_date
    FROM station_register AS line JOIN clean_stations USING (register_id)
    WHERE accreditation_start_year IS NULL
)
SELECT table_name, column_name, regexp_replace(cell, '[0-9]+', '9', 'g') AS shape,
       count(*) AS cell_count, min(cell) AS example
FROM lost
WHERE cell NOT IN ('', '-')
GROUP BY ALL
