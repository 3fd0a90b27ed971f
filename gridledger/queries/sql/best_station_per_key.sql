SELECT tier, state, match_key, key_fuel_family,
       count(*) OVER rivals AS station_count,
       register_id AS candidate_register_id,
       power_station_name AS candidate_power_station_name,
       accreditation_code AS candidate_accreditation_code,
       installed_capacity AS candidate_installed_capacity_mw,
       postcode AS candidate_postcode,
       fuel_source_s AS candidate_fuel_source,
       accreditation_start_date AS candidate_accreditation_start_date,
       accreditation_start_year AS candidate_accreditation_start_year,
       suspension_status AS candidate_suspension_status,
       baseline_mwh AS candidate_baseline_mwh,
       fuel_family AS candidate_fuel_family
FROM station_tier_keys
WHERE register_id IS NOT NULL
WINDOW rivals AS (PARTITION BY tier, state, match_key, key_fuel_family)
QUALIFY 1 = row_number() OVER (
    rivals ORDER BY is_unsuspended DESC, installed_capacity DESC, power_station_name, register_id
)
