SELECT place.*,
       (SELECT string_agg(box.state, ',' ORDER BY box.state)
        FROM state_codes AS box
        WHERE latitude BETWEEN box.min_latitude AND box.max_latitude
          AND longitude BETWEEN box.min_longitude AND box.max_longitude) AS found_in
FROM geocode_resolve AS place JOIN state_codes AS own USING (state)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN own.min_latitude AND own.max_latitude
       OR longitude NOT BETWEEN own.min_longitude AND own.max_longitude)
