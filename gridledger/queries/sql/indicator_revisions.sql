SELECT state, measure_code, abs_reference_year, count(*) AS publication_count,
       first(value ORDER BY measure_row_id) AS original_value,
       last(value ORDER BY measure_row_id) AS latest_value,
       (latest_value - original_value) / nullif(abs(original_value), 0) AS relative_change
FROM measure_values
WHERE measure_code IS NOT NULL
GROUP BY state, measure_code, abs_reference_year
HAVING original_value <> latest_value
