SELECT report_id,
       row_number() OVER (ORDER BY reporting_year_start, report_id) AS nger_row_id,
       source_file, reporting_period, reporting_year_start, reporting_year_end, abs_reference_year,
       reporting_entity, facility_name, row_type,
       coalesce(upper(place.trimmed), 'NAN') AS state,
       numbers.* EXCLUDE (report_id, unparsed_count),
       grid_connected, grid, primary_fuel, important_notes,
       exact AS facility_name_key,
       canonical AS facility_name_canonical,
       core AS facility_name_core,
       lower(company.trimmed) AS reporting_entity_key,
       family AS primary_fuel_family
FROM facility_reports AS line
JOIN reporting_periods USING (reporting_year_start)
JOIN clean_numeric AS numbers USING (report_id)
JOIN fuel_families ON primary_fuel IS NOT DISTINCT FROM fuel_text
LEFT JOIN name_keys ON facility_name = raw_name
LEFT JOIN trimmed_texts AS place ON line.state = place.raw
LEFT JOIN trimmed_texts AS company ON reporting_entity = company.raw
WHERE row_type = 'F'
