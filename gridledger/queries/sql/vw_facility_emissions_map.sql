SELECT nger_row_id, facility_name, state, reporting_period, electricity_production_mwh,
       total_emissions_t_co2_e, latitude, longitude, matched_is_renewable_power_station
FROM fact_nger_facility_year
NATURAL JOIN dim_facility
NATURAL JOIN dim_reporting_period
NATURAL LEFT JOIN fact_facility_location
