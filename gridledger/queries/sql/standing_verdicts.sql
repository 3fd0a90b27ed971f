-- The latest decided review of each facility, fuel family and station code.
SELECT exact AS facility_name_key, coalesce(upper(trimmed), 'NAN') AS state,
       family AS primary_fuel_family, accreditation_code, same_site, reviewed_at, review_id
FROM match_reviews
JOIN name_keys ON facility_name = raw_name
JOIN fuel_families ON primary_fuel IS NOT DISTINCT FROM fuel_text
LEFT JOIN trimmed_texts ON facility_state = raw
WHERE same_site IS NOT NULL AND exact <> '' AND accreditation_code <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY exact, state, family, accreditation_code ORDER BY reviewed_at DESC, review_id DESC
)
