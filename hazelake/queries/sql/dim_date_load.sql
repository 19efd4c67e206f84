SELECT date, date_key, year, month, day, iso_weekday, is_weekend, false AS is_new FROM dim_date
UNION
SELECT
    local_date, strftime(local_date, '%Y%m%d')::BIGINT,
    year(local_date)::INTEGER, month(local_date)::INTEGER, day(local_date)::INTEGER,
    isodow(local_date)::INTEGER, isodow(local_date) IN (6, 7), true
FROM silver_measurements
WHERE local_date NOT IN (SELECT date FROM dim_date)
