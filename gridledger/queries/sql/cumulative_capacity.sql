SELECT state, reporting_period, reporting_year_start, reporting_year_end, abs_reference_year,
       count(DISTINCT power_station_name) AS cumulative_renewable_power_station_count,
       coalesce(sum(installed_capacity), 0) AS cumulative_renewable_capacity_mw
FROM clean_stations JOIN reporting_periods ON accreditation_start_year <= reporting_year_end
WHERE lower(suspension_status) = 'unsuspended'
GROUP BY ALL
