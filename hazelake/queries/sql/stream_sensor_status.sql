-- uses: plausible_silver
SELECT
    sensor_id, ts_utc AS last_seen, location_id, value AS pm25,
    CASE WHEN value > 30 THEN 'poor' WHEN value > 15 THEN 'moderate' ELSE 'good' END AS band,
    count(*) OVER (PARTITION BY sensor_id) AS n_rows
FROM plausible_silver
WHERE pollutant_code = 'P2'
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY ts_utc DESC, as_of, run_id, record_pos, value_pos
) = 1
