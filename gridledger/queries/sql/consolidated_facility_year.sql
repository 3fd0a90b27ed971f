SELECT * EXCLUDE (candidate_register_id)
FROM clean_facilities
JOIN match_cascade USING (report_id)
LEFT JOIN pivot_measures USING (state, abs_reference_year)
