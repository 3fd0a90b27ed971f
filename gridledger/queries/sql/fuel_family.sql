SELECT fuel_text, family AS fuel_family, count(*) AS row_count
FROM (
    SELECT primary_fuel AS used FROM facility_reports
    UNION ALL SELECT fuel_source_s FROM station_register
)
JOIN fuel_families ON used IS NOT DISTINCT FROM fuel_text
GROUP BY ALL
