-- The short form of every facility and station name, or null where nothing is left of it.
WITH spellings AS (
    SELECT facility_name AS full_name FROM facility_reports
    UNION SELECT power_station_name FROM station_register
), shortened AS (
    SELECT full_name,
           lower(full_name).replace('lfg', '').replace('power station', '')
               .replace('power plant', '').replace('station', '').replace('plant', '') AS rest
    FROM spellings
)
SELECT full_name,
       nullif(regexp_replace(rest, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS short_name
FROM shortened
