SELECT response_id,
       CASE WHEN json_type(record, '$.time') = 'VARCHAR'
            THEN record ->> '$.time' END AS "timestamp",
       CASE WHEN json_type(record, '$.no') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.no' AS BIGINT) END AS "no",
       CASE WHEN json_type(record, '$.vals') = 'ARRAY'
            THEN json_array_length(record, '$.vals')::INT END AS value_count
FROM (SELECT response_id, json_extract(document, '$.data[0]') AS record FROM ${judged_responses})
