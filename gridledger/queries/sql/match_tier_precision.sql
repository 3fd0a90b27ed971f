WITH proposals AS (
    SELECT DISTINCT facility_match_method, facility_match_status, facility_name_key, state,
           primary_fuel_family, candidate_accreditation_code AS accreditation_code
    FROM clean_facilities JOIN match_cascade USING (report_id)
    WHERE candidate_accreditation_code <> ''
), shares AS (
    SELECT facility_match_method, facility_match_status, count(*) AS pair_count,
           count(same_site) AS n, avg(same_site::INTEGER) AS p, 1.96::DOUBLE AS z
    FROM proposals
    LEFT JOIN standing_verdicts
        USING (facility_name_key, state, primary_fuel_family, accreditation_code)
    GROUP BY ALL
), intervals AS (
    SELECT *, 1 + z * z / n AS scale, p + z * z / (2 * n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM shares
)
SELECT facility_match_method, facility_match_status, pair_count, n AS reviewed_pairs,
       p AS same_site_share,
       (centre - margin) / scale AS share_at_least,
       (centre + margin) / scale AS share_at_most
FROM intervals
