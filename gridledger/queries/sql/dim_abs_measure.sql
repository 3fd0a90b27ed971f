WITH wordings AS (
    SELECT measure_code, measure_name,
           nullif(parent_description, '') AS parent_description,
           nullif(description, '') AS description
    FROM clean_measures
    GROUP BY 1, 2, 3, 4
), paired AS (
    FROM wordings
    NATURAL JOIN (
        SELECT * EXCLUDE (measure_name, parent_description, description) FROM measure_coverage
    )
)
SELECT row_number() OVER (
           ORDER BY measure_code, parent_description, description, first_available_year,
                    last_available_year, available_year_count, state_count
       ) AS measure_id, *
FROM paired
