-- uses: loadable_silver as admitted, inserted
WITH marked AS (
    SELECT
        run_id,
        row_number() OVER (PARTITION BY sensor_id ORDER BY as_of, run_id) = 1
            AND sensor_id NOT IN (SELECT sensor_id FROM dim_sensor) AS new_sensor,
        row_number() OVER (PARTITION BY location_id ORDER BY as_of, run_id) = 1
            AND location_id NOT IN (SELECT location_id FROM dim_location) AS new_location,
        row_number() OVER (PARTITION BY local_date ORDER BY as_of, run_id) = 1
            AND local_date NOT IN (SELECT date FROM dim_date) AS new_date
    FROM admitted
)
SELECT
    run_id,
    coalesce(any_value(n_new), 0) AS n_inserted,
    count(*) - n_inserted AS n_ignored,
    count(*) FILTER (new_sensor) AS n_new_sensors,
    count(*) FILTER (new_location) AS n_new_locations,
    count(*) FILTER (new_date) AS n_new_dates
FROM marked
LEFT JOIN (SELECT run_id, count(*) AS n_new FROM inserted GROUP BY run_id) USING (run_id)
GROUP BY run_id
