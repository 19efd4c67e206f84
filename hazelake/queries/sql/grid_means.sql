-- uses: location_means
SELECT
    floor(latitude * 10)::INTEGER AS cell_lat, floor(longitude * 10)::INTEGER AS cell_lon,
    count(*) AS n_points, avg(pm25) AS pm25
FROM location_means
GROUP BY ALL
