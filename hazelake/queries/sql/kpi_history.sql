-- uses: paris
WITH covered AS (
    SELECT *, hour_start + to_hours(unnest(range(1, 25))) AS clock FROM paris
), hours AS (
    SELECT clock, local_hour, avg(value_ug_m3) AS hour_mean FROM covered GROUP BY ALL
)
SELECT
    clock,
    round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25,
    round(sum(is_above::INTEGER) * 1000 / count(*)) / 10 AS pct_above_limit,
    count(DISTINCT sensor_key) AS active_sensors,
    arg_min(local_hour, (hour_mean, local_hour)) AS best_hour
FROM covered JOIN hours USING (clock, local_hour)
GROUP BY clock
