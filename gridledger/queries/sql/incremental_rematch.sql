WITH listed AS (
    FROM station_tier_keys AS line
    WHERE update_id IN (SELECT update_id FROM register_merge)
       OR (register_id IS NOT NULL AND NOT EXISTS (
               FROM station_updates AS later
               WHERE later.accreditation_code = line.accreditation_code
          ))
), proposals AS (
    SELECT report_id, tier, accreditation_code, fuel_family, accreditation_start_year
    FROM facility_tier_keys JOIN listed USING (tier, state, match_key, key_fuel_family)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_id
        ORDER BY tier_no, is_unsuspended DESC, installed_capacity DESC, power_station_name,
                 register_id, update_id
    )
), compared AS (
    SELECT report_id,
           facility_match_method AS old_method,
           coalesce(tier, 'unmatched') AS new_method,
           facility_match_status AS old_status,
           CASE WHEN tier IS NULL THEN 'unmatched_eligible'
                WHEN fuel_family <> primary_fuel_family THEN 'rejected_fuel_family_mismatch'
                WHEN accreditation_start_year > reporting_year_end
                THEN 'rejected_future_accreditation'
                ELSE 'matched' END AS new_status,
           matched_accreditation_code AS old_accreditation_code,
           if(new_status = 'matched', accreditation_code, NULL) AS new_accreditation_code
    FROM match_cascade
    JOIN clean_facilities USING (report_id)
    LEFT JOIN proposals USING (report_id)
    WHERE facility_match_status <> 'outside_cer_scope_nonrenewable'
)
SELECT *
FROM compared
WHERE old_method <> new_method OR old_status <> new_status
   OR old_accreditation_code IS DISTINCT FROM new_accreditation_code
