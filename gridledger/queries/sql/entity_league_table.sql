WITH companies AS (
    SELECT reporting_period, reporting_entity_key,
           count(DISTINCT (state, facility_name_key)) FILTER (facility_name_key <> '')
               AS facility_count,
           coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes
    FROM clean_facilities
    WHERE reporting_entity_key <> ''
    GROUP BY ALL
)
SELECT reporting_period, reporting_entity_key, facility_count,
       tonnes AS total_emissions_t_co2_e,
       rank() OVER league AS emissions_rank,
       tonnes / nullif(sum(tonnes) OVER whole, 0) AS emissions_share,
       sum(tonnes) OVER league / nullif(sum(tonnes) OVER whole, 0) AS cumulative_share
FROM companies
WINDOW whole AS (PARTITION BY reporting_period),
       league AS (PARTITION BY reporting_period ORDER BY round(tonnes, 3) DESC)
