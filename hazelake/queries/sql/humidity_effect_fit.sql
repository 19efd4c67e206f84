-- uses: humidity_pairing
WITH pairs AS (
    SELECT sensor_model, humidity / 100 AS x, ln(1 + p.value) AS y
    FROM humidity_pairing p JOIN entries USING (run_id, record_pos, value_pos)
    WHERE humidity IS NOT NULL AND sensor_model IS NOT NULL
)
SELECT
    sensor_model,
    count(*) AS n_pairs,
    if(least(count(DISTINCT x), count(DISTINCT y)) > 1, regr_intercept(y, x), NULL) AS intercept,
    if(least(count(DISTINCT x), count(DISTINCT y)) > 1, regr_slope(y, x), NULL) AS slope
FROM pairs
GROUP BY sensor_model
