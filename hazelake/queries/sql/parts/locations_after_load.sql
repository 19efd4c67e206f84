-- The keys of new locations are free, and left out.
SELECT location_id, location_key, latitude, longitude, altitude, indoor, country, false AS is_new
FROM dim_location
UNION ALL
SELECT
    location_id, NULL,
    TRY_CAST(latitude::VARCHAR AS DECIMAL(9, 6)),
    TRY_CAST(longitude::VARCHAR AS DECIMAL(9, 6)),
    TRY_CAST(altitude::VARCHAR AS DECIMAL(18, 6)),
    indoor, country, true
FROM silver_measurements ANTI JOIN dim_location USING (location_id)
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY as_of, run_id, record_pos, value_pos
) = 1
