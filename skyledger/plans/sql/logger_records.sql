-- Every record of every accepted response, with its time where that is a real one.
WITH records AS (
    SELECT response_id, station_id, polled_at, document ->> '$.head.fields[*].name' AS names,
           unnest(document -> '$.data[*]') AS record,
           generate_subscripts(document -> '$.data[*]', 1)::INT - 1 AS record_pos
    FROM ${judged_responses} WHERE reason IS NULL
)
SELECT * EXCLUDE (record),
       CASE WHEN json_type(record, '$.time') = 'VARCHAR'
            THEN record ->> '$.time' END AS "timestamp",
       CASE WHEN json_type(record, '$.no') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> '$.no' AS BIGINT) END AS "no",
       CASE WHEN json_type(record, '$.vals') = 'ARRAY' THEN record -> '$.vals[*]' END AS vals,
       CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
             AND "timestamp" >= '0001'
            THEN try_cast("timestamp"[:19] AS TIMESTAMP) END AS logger_time
FROM records
