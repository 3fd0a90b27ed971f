SELECT (row_number() OVER (ORDER BY total_emissions_t_co2_e DESC, nger_row_id))::INTEGER
           AS list_position, *
FROM vw_facility_emissions_map
WHERE latitude + longitude IS NOT NULL
QUALIFY list_position <= 20
