SELECT measure_code, measure_name, parent_description, description,
       min(abs_reference_year) AS first_available_year,
       max(abs_reference_year) AS last_available_year,
       count(DISTINCT abs_reference_year) AS available_year_count,
       count(DISTINCT state) AS state_count,
       10 AS expected_year_count,
       count(DISTINCT abs_reference_year) / 10 AS coverage_ratio
FROM clean_measures
GROUP BY ALL
