SELECT report_id,
       max(candidate_register_id) FILTER (tier_no = 1) AS exact_register_id,
       max(candidate_register_id) FILTER (tier_no = 2) AS canonical_register_id,
       max(candidate_register_id) FILTER (tier_no = 3) AS core_register_id,
       count(DISTINCT candidate_register_id) > 1 AS tiers_disagree
FROM facility_tier_keys
LEFT JOIN best_station_per_key USING (tier, state, match_key, key_fuel_family)
GROUP BY report_id
