-- The ten periods from 2014-15 to 2023-24.
SELECT printf('%d-%02d', year, year + 1 - 2000) AS reporting_period,
       year::INTEGER AS reporting_year_start,
       (year + 1)::INTEGER AS reporting_year_end,
       (year + 1)::INTEGER AS abs_reference_year
FROM range(2014, 2024) AS years(year)
