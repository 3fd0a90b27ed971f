WITH by_fuel AS (
    SELECT state, reporting_year_end AS year, primary_fuel_family AS family,
           sum(electricity_production_mwh) AS mwh, sum(total_emissions_t_co2_e) AS tonnes
    FROM clean_facilities
    WHERE electricity_production_mwh > 0 AND total_emissions_t_co2_e IS NOT NULL
    GROUP BY ALL
), by_state AS (
    SELECT this.state, this.year, sum(this.mwh) AS mwh, sum(this.tonnes) AS tonnes,
           coalesce(sum(this.mwh * (this.tonnes / this.mwh - earlier.tonnes / earlier.mwh)), 0)
               AS by_intensity
    FROM by_fuel AS this
    LEFT JOIN by_fuel AS earlier
        ON this.state = earlier.state AND this.family = earlier.family
       AND this.year = earlier.year + 1
    GROUP BY ALL
)
SELECT this.state, this.year AS reporting_year_end,
       this.tonnes - earlier.tonnes AS emissions_change,
       (this.mwh - earlier.mwh) * earlier.tonnes / earlier.mwh AS output_effect,
       emissions_change - output_effect - this.by_intensity AS fuel_mix_effect,
       this.by_intensity AS intensity_effect
FROM by_state AS this
JOIN by_state AS earlier ON this.state = earlier.state AND this.year = earlier.year + 1
