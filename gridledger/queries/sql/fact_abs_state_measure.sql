SELECT measure_row_id, measure_id, state_id, abs_reference_year, value,
       nullif(source_file, '') AS source_file
FROM clean_measures
NATURAL JOIN dim_state
JOIN dim_abs_measure USING (measure_code)
