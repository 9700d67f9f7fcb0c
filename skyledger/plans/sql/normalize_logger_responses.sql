WITH pairs AS (
    SELECT *, names[place] AS name, vals[place] AS value
    FROM (
        SELECT *, unnest(generate_series(1, least(len(names), len(vals)))) AS place
        FROM ${logger_records} WHERE record_pos = 0
    )
    QUALIFY place = max(place) OVER (PARTITION BY response_id, name)
)
SELECT response_id, name, station_id, "timestamp", "no",
       CASE coalesce(json_type(value), 'NULL')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type,
       CASE WHEN value_type = 'number' THEN (value ->> '$')::DOUBLE END AS number_value,
       CASE WHEN value_type IN ('string', 'boolean') THEN value ->> '$' END AS text_value
FROM pairs
