WITH seen AS (
    SELECT state, measure_code, abs_reference_year AS year, arg_min(value, measure_row_id) AS value
    FROM measure_values
    WHERE measure_code IS NOT NULL
    GROUP BY ALL
), flanked AS (
    SELECT state, measure_code, abs_reference_year,
           max(year) FILTER (year <= abs_reference_year) AS year_0,
           min(year) FILTER (year >= abs_reference_year) AS year_1,
           arg_max(value, year) FILTER (year <= abs_reference_year) AS value_0,
           arg_min(value, year) FILTER (year >= abs_reference_year) AS value_1
    FROM (SELECT *, unnest(range(2015, 2025))::INTEGER AS abs_reference_year FROM seen)
    GROUP BY ALL
)
SELECT state, measure_code, abs_reference_year,
       if(year_0 = year_1, value_0,
          value_0 + (value_1 - value_0) * (abs_reference_year - year_0) / (year_1 - year_0))
           AS value,
       CASE WHEN year_0 = year_1 THEN 'observed'
            WHEN year_0 < year_1 THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM flanked
