-- Every number of every indicator line from 2015 to 2024.
SELECT measure_row_id, state, measure_code, parent_description, description,
       substr(year_column, 2)::INTEGER AS abs_reference_year, number AS value, source_file
FROM state_measures
UNPIVOT (
    cell FOR year_column IN (y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024)
)
JOIN cell_numbers USING (cell)
