-- uses: numbers
-- Every entry of every reading, parsed.
WITH unnested AS (
    SELECT
        *,
        unnest(sensordatavalues) AS entry,
        generate_subscripts(sensordatavalues, 1) - 1 AS value_pos,
        CASE
            WHEN regexp_full_match(timestamp, '\d{4}-\d\d?-\d\d? +\d\d?:\d\d?:\d\d?')
                AND timestamp NOT LIKE '0000%'
            THEN try_strptime(regexp_replace(timestamp, ' +', ' '), '%Y-%m-%d %H:%M:%S')
        END AS ts_utc
    FROM readings
)
SELECT
    run_id,
    record_pos,
    value_pos::INTEGER AS value_pos,
    entry.id AS measurement_id,
    id AS reading_id,
    sensor.id AS sensor_id,
    sensor.sensor_type.name AS sensor_model,
    sensor.sensor_type.manufacturer AS manufacturer,
    location.id AS location_id,
    lat.number AS latitude,
    lon.number AS longitude,
    alt.number AS altitude,
    coalesce(location.indoor, '') NOT IN ('', 'false') AND flag.number IS DISTINCT FROM 0 AS indoor,
    location.country AS country,
    entry.value_type AS pollutant_code,
    entry.value AS raw_value,
    measured.number AS value,
    ts_utc,
    timezone('Europe/Paris', timezone('UTC', ts_utc))::DATE AS local_date,
    hour(timezone('Europe/Paris', timezone('UTC', ts_utc)))::INTEGER AS local_hour
FROM unnested
LEFT JOIN numbers lat ON lat.text = location.latitude
LEFT JOIN numbers lon ON lon.text = location.longitude
LEFT JOIN numbers alt ON alt.text = location.altitude
LEFT JOIN numbers flag ON flag.text = location.indoor
LEFT JOIN numbers measured ON measured.text = entry.value
