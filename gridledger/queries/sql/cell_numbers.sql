-- Every quantity cell of any table that spells a finite number.
WITH cells AS (
    SELECT unnest([electricity_production_gj, electricity_production_mwh,
                   total_scope_1_emissions_t_co2_e, total_scope_2_emissions_t_co2_e,
                   total_emissions_t_co2_e, emission_intensity_t_co2_e_mwh]) AS cell
    FROM facility_reports
    UNION SELECT unnest([installed_capacity, baseline_mwh]) FROM station_register
    UNION SELECT unnest([installed_capacity, baseline_mwh]) FROM station_updates
    UNION SELECT unnest([y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024])
    FROM state_measures
), bare AS (
    SELECT cell, regexp_replace(replace(cell, ',', ''), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS digits
    FROM cells
)
SELECT cell, TRY_CAST(digits AS DOUBLE) AS number
FROM bare
WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(digits AS DOUBLE))
