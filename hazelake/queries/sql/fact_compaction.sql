SELECT
    date_key,
    date_key < 20261025 AS closed,
    count(*) AS n_facts,
    count(DISTINCT measurement_id) AS n_ids,
    sum(value_ug_m3)::DECIMAL(28, 6) AS value_sum,
    count(DISTINCT time_bucket(INTERVAL 15 MINUTES, ts_utc)) AS files_before,
    if(closed, least(files_before, ceil(n_facts / 1000000)::BIGINT), files_before) AS files_after
FROM fact_measurement
GROUP BY date_key
