SELECT *,
       cumulative_renewable_capacity_mw / nullif(total_businesses_count, 0) * 1000
           AS renewable_capacity_mw_per_1000_businesses,
       electricity_production_mwh / nullif(employee_income_earners_count, 0)
           AS electricity_mwh_per_income_earner,
       total_emissions_t_co2_e / nullif(employee_income_earners_count, 0)
           AS emissions_t_co2_e_per_income_earner
FROM state_year_totals
NATURAL LEFT JOIN cumulative_capacity
NATURAL LEFT JOIN pivot_measures
