-- Every version of a station, once under each tier key that it has.
WITH keyed AS (
    SELECT 'exact_name_state' AS tier, power_station_name_key AS match_key,
           'any' AS key_fuel_family, *
    FROM clean_station_versions
    UNION ALL SELECT 'canonical_name_state', power_station_name_canonical, 'any', *
    FROM clean_station_versions
    UNION ALL SELECT 'core_name_state_fuel', power_station_name_core, fuel_family, *
    FROM clean_station_versions
)
SELECT *, coalesce(lower(suspension_status) = 'unsuspended', false) AS is_unsuspended
FROM keyed
WHERE match_key <> ''
