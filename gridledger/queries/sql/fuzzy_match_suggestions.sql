WITH unmatched AS (
    SELECT DISTINCT state, primary_fuel_family, facility_name_core
    FROM clean_facilities JOIN match_cascade USING (report_id)
    WHERE facility_match_status = 'unmatched_eligible' AND facility_name_core <> ''
), close AS (
    SELECT unmatched.*,
           match_key AS power_station_name_core,
           levenshtein(facility_name_core, match_key)::INTEGER AS edit_distance,
           candidate_register_id AS register_id
    FROM unmatched JOIN best_station_per_key USING (state)
    WHERE tier = 'core_name_state_fuel' AND key_fuel_family = primary_fuel_family
)
SELECT *,
       (row_number() OVER (PARTITION BY state, primary_fuel_family, facility_name_core
                           ORDER BY edit_distance, power_station_name_core))::INTEGER
           AS suggestion_rank
FROM close
WHERE edit_distance <= 2
