-- uses: outdoor_pm25
SELECT * FROM outdoor_pm25 WHERE latitude BETWEEN 48.5 AND 49.1 AND longitude BETWEEN 1.9 AND 2.9
