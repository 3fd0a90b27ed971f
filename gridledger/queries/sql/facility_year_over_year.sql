WITH yearly AS (
    SELECT facility_name_key AS name, state, reporting_year_end AS year,
           coalesce(sum(electricity_production_mwh), 0) AS mwh,
           coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes
    FROM clean_facilities
    WHERE facility_name_key <> ''
    GROUP BY ALL
)
SELECT this.name AS facility_name_key, this.state, this.year AS reporting_year_end,
       this.mwh AS electricity_production_mwh, this.tonnes AS total_emissions_t_co2_e,
       CASE WHEN this.year = min(this.year) OVER facility THEN 'first'
            WHEN previous.year IS NOT NULL THEN 'continued'
            ELSE 'returned' END AS presence,
       this.mwh / nullif(previous.mwh, 0) AS mwh_ratio,
       this.tonnes / nullif(previous.tonnes, 0) AS emissions_ratio,
       this.year = max(this.year) OVER facility AS is_latest
FROM yearly AS this
LEFT JOIN yearly AS previous
    ON this.name = previous.name AND this.state = previous.state AND this.year = previous.year + 1
WINDOW facility AS (PARTITION BY this.name, this.state)
