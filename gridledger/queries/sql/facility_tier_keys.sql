-- Every renewable facility row, once for each tier, numbered from strict to loose.
SELECT report_id, state,
       unnest([1, 2, 3]) AS tier_no,
       unnest(['exact_name_state', 'canonical_name_state', 'core_name_state_fuel']) AS tier,
       unnest([facility_name_key, facility_name_canonical, facility_name_core]) AS match_key,
       unnest(['any', 'any', primary_fuel_family]) AS key_fuel_family
FROM clean_facilities
WHERE primary_fuel_family IN ('solar', 'wind', 'hydro', 'bioenergy')
