WITH everything AS (
    SELECT state, reporting_period, count(*) AS lines,
           coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes
    FROM clean_facilities
    WHERE facility_name_key <> '' AND reporting_entity_key <> ''
    GROUP BY ALL
), latest AS (
    SELECT state, reporting_period, count(*) AS lines,
           coalesce(sum(total_emissions_t_co2_e), 0) AS tonnes
    FROM restatement_upsert
    GROUP BY ALL
)
SELECT state, reporting_period,
       everything.lines - latest.lines AS superseded_lines,
       everything.tonnes AS emissions_of_all_lines,
       latest.tonnes AS emissions_of_current_lines,
       everything.tonnes / nullif(latest.tonnes, 0) - 1 AS overstatement
FROM everything JOIN latest USING (state, reporting_period)
