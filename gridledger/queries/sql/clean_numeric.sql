WITH cells AS (
    SELECT report_id, quantity, cell, number
    FROM facility_reports
    UNPIVOT INCLUDE NULLS (cell FOR quantity IN (
        electricity_production_gj AS 'gj', electricity_production_mwh AS 'mwh',
        total_scope_1_emissions_t_co2_e AS 'scope 1', total_scope_2_emissions_t_co2_e AS 'scope 2',
        total_emissions_t_co2_e AS 'total', emission_intensity_t_co2_e_mwh AS 'intensity'
    ))
    LEFT JOIN cell_numbers USING (cell)
)
SELECT report_id,
       max(number) FILTER (quantity = 'gj') AS electricity_production_gj,
       max(number) FILTER (quantity = 'mwh') AS electricity_production_mwh,
       max(number) FILTER (quantity = 'scope 1') AS total_scope_1_emissions_t_co2_e,
       max(number) FILTER (quantity = 'scope 2') AS total_scope_2_emissions_t_co2_e,
       max(number) FILTER (quantity = 'total') AS total_emissions_t_co2_e,
       max(number) FILTER (quantity = 'intensity') AS emission_intensity_t_co2_e_mwh,
       (count(*) FILTER (number IS NULL AND cell NOT IN ('', '-')))::INTEGER AS unparsed_count
FROM cells
GROUP BY report_id
