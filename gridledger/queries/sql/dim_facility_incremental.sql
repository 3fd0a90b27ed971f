WITH arrivals AS (
    SELECT facility_name_key, state,
           min(landed_at) >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AS is_new
    FROM landed_facilities
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY is_new, facility_name_key, state) AS facility_id,
       * EXCLUDE (facility_id)
FROM dim_facility JOIN arrivals USING (facility_name_key, state)
