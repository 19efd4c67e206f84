-- uses: readings, entries
SELECT
    coalesce(pollutant_code, '') AS value_type,
    value_type IN ('P0', 'P1', 'P2') AS is_kept,
    count(*) AS n_entries,
    count(DISTINCT sensor_id) AS n_sensors,
    count(*) FILTER (coalesce(raw_value, '') = '') AS n_missing,
    count(*) FILTER (raw_value <> '' AND value IS NULL) AS n_unparsable,
    count(*) FILTER (NOT isfinite(value)) AS n_not_finite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value
FROM entries
GROUP BY value_type
