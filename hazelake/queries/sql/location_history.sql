WITH reports AS (
    SELECT
        location_id, ts_utc, indoor,
        TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
        TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude,
        row_number() OVER (
            PARTITION BY location_id ORDER BY ts_utc, as_of, run_id, record_pos, value_pos
        ) AS place
    FROM silver_measurements
), changes AS (
    FROM reports
    WINDOW in_order AS (PARTITION BY location_id ORDER BY place)
    QUALIFY latitude IS DISTINCT FROM lag(latitude) OVER in_order
        OR longitude IS DISTINCT FROM lag(longitude) OVER in_order
        OR indoor IS DISTINCT FROM lag(indoor) OVER in_order
)
SELECT
    location_id, (row_number() OVER versions)::INTEGER AS version, latitude, longitude, indoor,
    ts_utc AS valid_from, lead(ts_utc) OVER versions AS valid_until
FROM changes
WINDOW versions AS (PARTITION BY location_id ORDER BY place)
