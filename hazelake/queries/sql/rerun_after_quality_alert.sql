-- uses: admitted
WITH first_valid AS (
    SELECT * FROM checked WHERE is_valid AND value <= 1
), first_pass AS (
    SELECT
        run_id,
        if(n_total = 0, 0, printf('%.2f', 100.0::DOUBLE * count(is_valid) / n_total)::DOUBLE)
            AS first_pass_rate
    FROM quality_report LEFT JOIN first_valid USING (run_id)
    GROUP BY run_id, n_total
), loaded_before AS (
    SELECT measurement_id FROM fact_measurement
    UNION
    SELECT measurement_id FROM first_valid JOIN first_pass USING (run_id) WHERE first_pass_rate >= 50
), second_inserts AS (
    SELECT arg_min(run_id, (as_of, run_id)) AS run_id
    FROM admitted ANTI JOIN loaded_before USING (measurement_id)
    GROUP BY measurement_id
)
SELECT
    run_id,
    first_pass_rate, if(first_pass_rate >= 50, 'loaded', 'quality_alert') AS first_status,
    pass_rate, if(passed, 'loaded', 'quality_alert') AS status,
    (SELECT count(*) FROM second_inserts i WHERE i.run_id = first_pass.run_id) AS n_inserted,
    n_valid AS n_silver_rows, n_rejected AS n_quarantine_rows
FROM first_pass JOIN quality_report USING (run_id)
