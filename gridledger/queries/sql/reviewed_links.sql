WITH approvals AS (
    SELECT facility_name_key, verdict.state, primary_fuel_family,
           accreditation_code AS approved_code, accreditation_start_year AS since
    FROM standing_verdicts AS verdict JOIN clean_stations USING (accreditation_code)
    WHERE same_site
    QUALIFY 1 = row_number() OVER (
        PARTITION BY facility_name_key, verdict.state, primary_fuel_family
        ORDER BY reviewed_at DESC, review_id DESC, since NULLS LAST
    )
), decided AS (
    SELECT report_id, facility_match_status, matched_accreditation_code, approved_code,
           CASE WHEN facility_match_found AND same_site THEN 'confirmed'
                WHEN facility_match_found AND same_site IS NULL THEN 'automatic'
                WHEN facility_match_found AND approved_code IS NULL THEN 'removed'
                WHEN facility_match_found THEN 'replaced'
                WHEN approved_code IS NULL THEN 'unlinked'
                ELSE 'added' END AS decision
    FROM clean_facilities AS line
    JOIN match_cascade USING (report_id)
    LEFT JOIN standing_verdicts AS own
           ON own.facility_name_key = line.facility_name_key AND own.state = line.state
          AND own.primary_fuel_family = line.primary_fuel_family
          AND own.accreditation_code = matched_accreditation_code
    LEFT JOIN approvals
           ON approvals.facility_name_key = line.facility_name_key AND approvals.state = line.state
          AND approvals.primary_fuel_family = line.primary_fuel_family
          AND coalesce(since, 0) <= reporting_year_end
    WHERE facility_match_status <> 'outside_cer_scope_nonrenewable'
)
SELECT * EXCLUDE (approved_code),
       if(decision IN ('confirmed', 'automatic'), matched_accreditation_code, approved_code)
           AS final_accreditation_code
FROM decided
