-- The lines of the register and of its updates, cleaned alike.
WITH dated AS (
    SELECT line.*,
           CASE WHEN regexp_full_match(trimmed, '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(trimmed, '%d/%m/%Y')
                WHEN regexp_full_match(trimmed, '\d{1,2}-\d{1,2}-\d{4}')
                THEN try_strptime(trimmed, '%d-%m-%Y')
                WHEN regexp_full_match(trimmed, '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(trimmed, '%Y-%m-%d') END::DATE AS parsed,
           if(year(parsed) > 0, parsed, NULL) AS start_date
    FROM (FROM station_register UNION ALL BY NAME FROM station_updates) AS line
    LEFT JOIN trimmed_texts ON accreditation_start_date = raw
)
SELECT register_id, update_id, changed_at, withdrawn, accreditation_code, power_station_name,
       exact AS power_station_name_key,
       canonical AS power_station_name_canonical,
       core AS power_station_name_core,
       coalesce(upper(place.trimmed), 'NAN') AS state,
       postcode,
       capacity.number AS installed_capacity,
       fuel_source_s,
       family AS fuel_family,
       start_date AS accreditation_start_date,
       year(start_date)::INTEGER AS accreditation_start_year,
       standing.trimmed AS suspension_status,
       baseline.number AS baseline_mwh,
       station_comment, source_file
FROM dated
JOIN fuel_families ON fuel_source_s IS NOT DISTINCT FROM fuel_text
LEFT JOIN name_keys ON power_station_name = raw_name
LEFT JOIN trimmed_texts AS place ON dated.state = place.raw
LEFT JOIN trimmed_texts AS standing ON dated.suspension_status = standing.raw
LEFT JOIN cell_numbers AS capacity ON dated.installed_capacity = capacity.cell
LEFT JOIN cell_numbers AS baseline ON dated.baseline_mwh = baseline.cell
