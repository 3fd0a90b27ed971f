SELECT source_file,
       lower(trimmed) AS reporting_entity_key,
       first(number ORDER BY report_id) FILTER (row_type = 'C') AS stated_emissions,
       count(*) FILTER (row_type = 'F') AS facility_rows,
       coalesce(sum(number) FILTER (row_type = 'F'), 0) AS facility_emissions,
       abs(round(stated_emissions - facility_emissions, 3)) <= 1 AS agrees
FROM facility_reports
JOIN trimmed_texts ON reporting_entity = raw AND trimmed <> ''
LEFT JOIN cell_numbers ON total_emissions_t_co2_e = cell
GROUP BY source_file, reporting_entity_key
HAVING bool_or(row_type = 'C')
