WITH aged AS (
    SELECT
        date_trunc('hour', as_of) AS hour_start,
        CASE
            WHEN regexp_full_match(timestamp, '\d{4}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?')
                AND timestamp NOT LIKE '0000%'
            THEN try_strptime(regexp_replace(timestamp, ' +', ' '), '%Y-%m-%d %H:%M:%S')
        END AS ts_utc,
        epoch(as_of) - epoch(ts_utc) AS age
    FROM feed_readings JOIN feed_runs USING (run_id)
)
SELECT
    hour_start,
    count(*) AS n_readings,
    count(*) FILTER (age IS NULL) AS n_no_time,
    count(*) FILTER (age < -300) AS n_future,
    count(*) FILTER (age BETWEEN -300 AND 300) AS n_on_time,
    count(*) FILTER (age > 300 AND age <= 3600) AS n_late,
    count(*) FILTER (age > 3600) AS n_stale
FROM aged
GROUP BY hour_start
