-- The family of every spelling of a fuel, null included.
WITH spellings AS (
    SELECT primary_fuel AS raw FROM facility_reports
    UNION SELECT primary_fuel FROM match_reviews
    UNION SELECT fuel_source_s FROM station_register
    UNION SELECT fuel_source_s FROM station_updates
), folded AS (
    SELECT raw, lower(trimmed) AS fuel FROM spellings LEFT JOIN trimmed_texts USING (raw)
)
SELECT raw AS fuel_text,
       CASE WHEN fuel IS NULL OR fuel IN ('', 'nan') THEN 'unknown'
            WHEN fuel LIKE '%solar%' THEN 'solar'
            WHEN fuel LIKE '%wind%' THEN 'wind'
            WHEN fuel LIKE '%hydro%' THEN 'hydro'
            WHEN regexp_matches(fuel, 'biomass|biogas|bagasse|landfill|waste') THEN 'bioenergy'
            WHEN fuel LIKE '%battery%' THEN 'battery'
            WHEN fuel LIKE '%gas%' THEN 'gas'
            WHEN fuel LIKE '%coal%' THEN 'coal'
            WHEN regexp_matches(fuel, 'diesel|oil|kerosene|petrol') THEN 'liquid_fuel'
            ELSE 'other' END AS family
FROM folded
