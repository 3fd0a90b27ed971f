SELECT (SELECT count(*) FROM geocode_resolve) AS facility_count,
       (SELECT count(*) - count(latitude) FROM geocode_resolve) AS missing_facilities,
       (SELECT 100 * avg((latitude IS NULL)::INTEGER) FROM geocode_resolve) AS missing_pct,
       (SELECT count(*) FROM clean_facilities) AS rows_before,
       count(*) AS rows_after,
       count(*) - count(latitude) AS rows_without_latitude
FROM clean_facilities LEFT JOIN geocode_resolve USING (facility_name, state)
