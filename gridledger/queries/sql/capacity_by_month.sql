-- The published register counts as the earliest month of all.
WITH versions AS (
    SELECT *, coalesce(date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE, '-infinity')
                  AS since
    FROM clean_station_versions
    WHERE accreditation_code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY accreditation_code, since
        ORDER BY changed_at DESC, update_id DESC, register_id DESC
    )
), spans AS (
    SELECT state, installed_capacity, since,
           lead(since, 1, 'infinity') OVER (PARTITION BY accreditation_code ORDER BY since) AS until
    FROM versions
    QUALIFY lower(suspension_status) = 'unsuspended' AND withdrawn IS NOT TRUE
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT unnest([since, until]) AS month FROM spans)
    WHERE isfinite(month)
    UNION ALL SELECT '-infinity'::DATE
), months AS (
    SELECT DISTINCT state, month FROM spans JOIN calendar ON since <= month
)
SELECT months.state, nullif(month, '-infinity') AS month_start, count(since) AS station_count,
       coalesce(sum(installed_capacity), 0) AS capacity_mw
FROM months LEFT JOIN spans ON months.state = spans.state AND since <= month AND month < until
GROUP BY months.state, month
