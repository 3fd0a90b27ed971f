SELECT reporting_period,
       floor(latitude / 0.5)::INTEGER AS cell_y,
       floor(longitude / 0.5)::INTEGER AS cell_x,
       count(DISTINCT place) AS facility_count,
       coalesce(sum(electricity_production_mwh), 0) AS electricity_production_mwh,
       coalesce(sum(total_emissions_t_co2_e), 0) AS total_emissions_t_co2_e
FROM clean_facilities JOIN located_facilities USING (facility_name, state)
GROUP BY ALL
