WITH versions AS (
    SELECT accreditation_code,
           if(withdrawn, 'withdrawn', lower(suspension_status)) AS status,
           if(withdrawn, NULL, installed_capacity) AS capacity,
           changed_at AS valid_from
    FROM clean_station_versions
    WHERE accreditation_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accreditation_code, changed_at ORDER BY update_id DESC, register_id DESC
    )
), changes AS (
    FROM versions
    WINDOW so_far AS (PARTITION BY accreditation_code ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER so_far = 1
         OR status IS DISTINCT FROM lag(status) OVER so_far
         OR capacity IS DISTINCT FROM lag(capacity) OVER so_far
)
SELECT accreditation_code, (row_number() OVER in_time)::INTEGER AS version_no, status,
       capacity AS installed_capacity, valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY accreditation_code ORDER BY valid_from NULLS FIRST)
