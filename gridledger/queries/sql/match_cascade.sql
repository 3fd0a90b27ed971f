WITH proposals AS (
    SELECT report_id, tier, COLUMNS('^candidate_')
    FROM facility_tier_keys
    JOIN best_station_per_key USING (tier, state, match_key, key_fuel_family)
    QUALIFY tier_no = min(tier_no) OVER (PARTITION BY report_id)
), validated AS (
    SELECT *,
           CASE WHEN primary_fuel_family NOT IN ('solar', 'wind', 'hydro', 'bioenergy')
                THEN 'outside_cer_scope_nonrenewable'
                WHEN tier IS NULL THEN 'unmatched_eligible'
                WHEN candidate_fuel_family <> primary_fuel_family
                THEN 'rejected_fuel_family_mismatch'
                WHEN candidate_accreditation_start_year > reporting_year_end
                THEN 'rejected_future_accreditation'
                ELSE 'matched' END AS status
    FROM clean_facilities LEFT JOIN proposals USING (report_id)
)
SELECT report_id,
       COLUMNS('^candidate_'),
       CASE WHEN status = 'matched' THEN COLUMNS('^candidate_([^r].*)') END AS 'matched_\1',
       coalesce(tier, if(status = 'unmatched_eligible', 'unmatched', status))
           AS facility_match_method,
       status AS facility_match_status,
       status = 'matched' AS facility_match_found,
       status = 'matched' AS matched_is_renewable_power_station
FROM validated
