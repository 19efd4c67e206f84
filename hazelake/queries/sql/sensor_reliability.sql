WITH loaded AS (
    SELECT sensor_id, count(DISTINCT measurement_id) AS n_ids
    FROM dim_sensor LEFT JOIN fact_measurement USING (sensor_key)
    GROUP BY sensor_id
), rejected AS (
    SELECT sensor_id, string_split(reject_reasons, ',') AS failed
    FROM quarantined_measurements
    WHERE sensor_id IS NOT NULL
)
SELECT
    sensor_id,
    coalesce(any_value(n_ids), 0) AS n_loaded,
    count(failed) AS n_rejected,
    count(*) FILTER ('completeness' IN failed) AS n_completeness,
    count(*) FILTER ('accuracy' IN failed) AS n_accuracy,
    count(*) FILTER ('consistency' IN failed) AS n_consistency,
    count(*) FILTER ('freshness' IN failed) AS n_freshness,
    count(*) FILTER ('uniqueness' IN failed) AS n_uniqueness,
    n_rejected / nullif(n_loaded + n_rejected, 0) AS reject_share
FROM loaded FULL JOIN rejected USING (sensor_id)
GROUP BY sensor_id
