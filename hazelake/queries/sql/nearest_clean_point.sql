-- uses: location_means
SELECT
    p.*, c.latitude AS clean_latitude, c.longitude AS clean_longitude, c.pm25 AS clean_pm25,
    round(2 * 6371000 * asin(sqrt(
        sin(radians(c.latitude - p.latitude) / 2) ^ 2
        + cos(radians(p.latitude)) * cos(radians(c.latitude))
        * sin(radians(c.longitude - p.longitude) / 2) ^ 2
    )))::BIGINT AS distance_m
FROM location_means p LEFT JOIN location_means c ON c.pm25 <= 15
WHERE p.pm25 > 15
QUALIFY row_number() OVER (
    PARTITION BY p.latitude, p.longitude ORDER BY distance_m, c.latitude, c.longitude
) = 1
