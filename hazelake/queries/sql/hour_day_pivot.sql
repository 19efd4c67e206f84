-- uses: paris
WITH cells AS (
    SELECT
        local_hour, 'd' || (DATE '2026-10-25' - local_date) AS days_back,
        round(sum(value_ug_m3) * 10 / count(*)) / 10 AS pm25
    FROM paris
    WHERE local_date >= '2026-10-19'
    GROUP BY ALL
)
FROM cells PIVOT (max(pm25) FOR days_back IN ('d0', 'd1', 'd2', 'd3', 'd4', 'd5', 'd6'))
