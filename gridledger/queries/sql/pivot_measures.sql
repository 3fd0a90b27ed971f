PIVOT clean_measures
ON measure_name IN (
    'business_entries_count', 'business_exits_count', 'employee_income_earners_count',
    'mean_employee_income_aud', 'median_employee_income_aud', 'total_businesses_count',
    'total_employee_income_million_aud', 'utilities_businesses_count'
)
USING arg_min(value, measure_row_id)
GROUP BY state, abs_reference_year
