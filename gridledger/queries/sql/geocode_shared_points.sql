SELECT latitude, longitude, count(*) AS facility_count, count(DISTINCT core) AS name_count,
       sum(tonnes) AS total_emissions_t_co2_e
FROM located_facilities JOIN name_keys ON facility_name = raw_name
GROUP BY ALL
HAVING name_count >= 2
