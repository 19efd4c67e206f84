-- uses: admitted
WITH places AS (
    SELECT
        location_id, indoor,
        TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
        TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude
    FROM admitted
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY as_of, run_id, record_pos, value_pos
    ) = 1
), facts AS (
    SELECT location_id, pollutant_code, ts_utc, value::VARCHAR::DECIMAL(18, 6) AS value_ug_m3
    FROM admitted
    QUALIFY row_number() OVER (
        PARTITION BY measurement_id ORDER BY as_of, run_id, record_pos, value_pos
    ) = 1
)
SELECT
    latitude, longitude, count(*) AS n_measurements,
    round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25
FROM facts JOIN places USING (location_id)
WHERE pollutant_code = 'P2' AND ts_utc >= '2026-10-26 12:00:00' AND NOT indoor
    AND latitude BETWEEN 48.5 AND 49.1 AND longitude BETWEEN 1.9 AND 2.9
GROUP BY ALL
