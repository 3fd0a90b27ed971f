SELECT measure_code,
       count(DISTINCT abs_reference_year) AS year_count,
       count(DISTINCT state) AS state_count,
       count(intensity) AS pair_count,
       CASE WHEN count(intensity) >= 3 AND count(DISTINCT intensity) > 1
                 AND count(DISTINCT value) FILTER (intensity IS NOT NULL) > 1
            THEN corr(value, intensity) END AS correlation
FROM indicator_gap_fill
LEFT JOIN (
    SELECT state, abs_reference_year, emissions_intensity_t_co2_e_per_mwh AS intensity
    FROM state_year_totals
) USING (state, abs_reference_year)
WHERE origin = 'observed'
GROUP BY measure_code
