-- uses: admitted
SELECT *, value::VARCHAR::DECIMAL(18, 6) AS value_ug_m3
FROM admitted ANTI JOIN fact_measurement USING (measurement_id)
QUALIFY row_number() OVER (
    PARTITION BY measurement_id ORDER BY as_of, run_id, record_pos, value_pos
) = 1
