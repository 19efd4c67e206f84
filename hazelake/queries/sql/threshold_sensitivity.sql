-- uses: checked
WITH candidates(max_value, max_age_minutes, min_pass_rate) AS (
    VALUES
        (999, 60, 50),
        (2000, 60, 50), (500, 60, 50), (100, 60, 50), (25, 60, 50),
        (999, 1440, 50), (999, 120, 50), (999, 30, 50), (999, 15, 50), (999, 5, 50),
        (999, 60, 25), (999, 60, 75), (999, 60, 90)
), hopeless AS (
    -- Rows that fail whatever the ceiling and the age limit are.
    SELECT run_id, record_pos, value_pos FROM failures WHERE rule NOT IN ('accuracy', 'freshness')
    UNION
    SELECT run_id, record_pos, value_pos FROM rule_accuracy
    WHERE value_problem <> 'too_high' OR position_problem IS NOT NULL
), measured AS (
    SELECT checked.run_id, value, ts_utc, hopeless.run_id IS NULL AS is_sound
    FROM checked LEFT JOIN hopeless USING (run_id, record_pos, value_pos)
), counts AS (
    SELECT
        max_value, max_age_minutes, min_pass_rate, run_id,
        count(is_sound) AS n_total,
        count(*) FILTER (
            is_sound AND value <= max_value AND ts_utc >= runs.as_of - to_minutes(max_age_minutes)
        ) AS n_valid
    FROM runs LEFT JOIN measured USING (run_id), candidates
    GROUP BY ALL
), judged AS (
    SELECT
        *,
        if(n_total = 0, 0, printf('%.2f', 100.0::DOUBLE * n_valid / n_total)::DOUBLE)
            >= min_pass_rate AS passed
    FROM counts
)
SELECT
    max_value::DOUBLE AS max_value,
    max_age_minutes::DOUBLE AS max_age_minutes,
    5::DOUBLE AS future_tolerance_minutes,
    min_pass_rate::DOUBLE AS min_pass_rate,
    count(*) AS n_runs,
    count(*) FILTER (passed) AS n_runs_passed,
    sum(if(passed, n_valid, 0))::BIGINT AS n_admitted,
    sum(if(passed, 0, n_valid))::BIGINT AS n_withheld,
    sum(n_total - n_valid)::BIGINT AS n_rejected
FROM judged
GROUP BY ALL
