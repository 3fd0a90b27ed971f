SELECT measure_row_id, state, measure_code, measure_name, parent_description, description,
       abs_reference_year, value, source_file
FROM measure_values
JOIN (VALUES
    ('INCOME_4', 'employee_income_earners_count'),
    ('INCOME_3', 'total_employee_income_million_aud'),
    ('INCOME_2', 'median_employee_income_aud'),
    ('INCOME_21', 'mean_employee_income_aud'),
    ('CABEE_5', 'total_businesses_count'),
    ('CABEE_10', 'business_entries_count'),
    ('CABEE_15', 'business_exits_count'),
    ('CABEE_23', 'utilities_businesses_count')
) AS headline(measure_code, measure_name) USING (measure_code)
