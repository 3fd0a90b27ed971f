WITH deciding AS (
    SELECT *, count(register_id) OVER versions > 0 AS in_base
    FROM clean_station_versions
    WHERE accreditation_code IS NOT NULL
    WINDOW versions AS (PARTITION BY accreditation_code)
    QUALIFY 1 = row_number() OVER (
        versions ORDER BY changed_at DESC, update_id DESC, register_id DESC
    )
)
SELECT * EXCLUDE (register_id, update_id, changed_at, withdrawn, source_file, in_base),
       CASE WHEN update_id IS NULL THEN 'kept' WHEN in_base THEN 'updated' ELSE 'inserted' END
           AS change_kind,
       update_id
FROM deciding
WHERE withdrawn IS NOT true
