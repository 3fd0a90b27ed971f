WITH holdings AS (
    SELECT reporting_entity_key, facility_name_key, state, reporting_year_end,
           coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes, max(primary_fuel_family) AS family,
           max(electricity_production_mwh) FILTER (electricity_production_mwh > 0) AS mwh
    FROM clean_facilities
    WHERE reporting_entity_key <> '' AND facility_name_key <> ''
    GROUP BY ALL
), compared AS (
    SELECT reporting_entity_key, facility_name_key, state, reporting_year_end,
           earlier.tonnes AS was, holdings.tonnes AS now,
           coalesce(holdings.family, earlier.family) AS fuel,
           floor(ln(coalesce(holdings.mwh, earlier.mwh)) / ln(1.5)) AS band,
           count(was) OVER site > 1 OR count(now) OVER site > 1 AS is_shared
    FROM holdings
    FULL JOIN (
        SELECT * REPLACE (reporting_year_end + 1 AS reporting_year_end) FROM holdings
    ) AS earlier USING (reporting_entity_key, facility_name_key, state, reporting_year_end)
    WINDOW site AS (PARTITION BY facility_name_key, state, reporting_year_end)
), judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM compared AS other
        WHERE other.facility_name_key = own.facility_name_key AND other.state = own.state
          AND other.reporting_year_end = own.reporting_year_end
          AND (own.was IS NULL AND other.now IS NULL OR own.now IS NULL AND other.was IS NULL)
          AND (NOT own.is_shared OR other.fuel = own.fuel AND abs(other.band - own.band) <= 1)
    ) AS is_sale
    FROM compared AS own
)
SELECT reporting_entity_key, reporting_year_end,
       coalesce(sum(was), 0) AS previous_emissions,
       coalesce(sum(now - was), 0) AS like_for_like,
       coalesce(sum(now) FILTER (was IS NULL AND is_sale), 0) AS acquired,
       coalesce(sum(-was) FILTER (now IS NULL AND is_sale), 0) AS divested,
       coalesce(sum(now) FILTER (was IS NULL AND NOT is_sale), 0) AS opened,
       coalesce(sum(-was) FILTER (now IS NULL AND NOT is_sale), 0) AS closed,
       coalesce(sum(now), 0) AS total_emissions_t_co2_e
FROM judged
WHERE reporting_year_end BETWEEN 2016 AND 2024
GROUP BY ALL
