WITH latest AS (
    SELECT
        location_id, indoor, as_of,
        TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)) AS latitude,
        TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)) AS longitude
    FROM silver_measurements
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY as_of DESC, run_id DESC, record_pos DESC, value_pos DESC
    ) = 1
)
SELECT
    location_id,
    d.latitude AS stored_latitude, d.longitude AS stored_longitude, d.indoor AS stored_indoor,
    l.latitude, l.longitude, l.indoor, as_of AS reported_at
FROM latest l JOIN dim_location d USING (location_id)
WHERE l.latitude IS DISTINCT FROM d.latitude
    OR l.longitude IS DISTINCT FROM d.longitude
    OR l.indoor IS DISTINCT FROM d.indoor
