-- uses: readable_responses
WITH decoded AS (
    SELECT run_id, json_transform(body, '[{
        "id": "BIGINT",
        "timestamp": "VARCHAR",
        "sensor": {"id": "BIGINT", "sensor_type": {"name": "VARCHAR", "manufacturer": "VARCHAR"}},
        "location": {
            "id": "BIGINT", "latitude": "VARCHAR", "longitude": "VARCHAR", "altitude": "VARCHAR",
            "indoor": "VARCHAR", "country": "VARCHAR"
        },
        "sensordatavalues": [{"id": "BIGINT", "value_type": "VARCHAR", "value": "VARCHAR"}]
    }]') AS elements
    FROM readable_responses
)
SELECT
    run_id,
    (generate_subscripts(elements, 1) - 1)::INTEGER AS record_pos,
    unnest(elements, max_depth := 2)
FROM decoded
