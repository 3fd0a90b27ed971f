-- Every short text of any table, next to itself without outer Unicode white space.
WITH texts AS (
    SELECT unnest([reporting_entity, facility_name, state, primary_fuel]) AS raw
    FROM facility_reports
    UNION SELECT unnest([power_station_name, state, fuel_source_s, accreditation_start_date,
                         suspension_status])
    FROM (FROM station_register UNION ALL BY NAME FROM station_updates)
    UNION SELECT unnest([facility_name, facility_state]) FROM match_reviews
)
SELECT raw, regexp_replace(raw, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed
FROM texts
