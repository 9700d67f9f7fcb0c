-- Each distinct response with its parsed document and the reason for rejecting it, if any.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM logger_responses
)
SELECT *,
       CASE WHEN body IS NULL THEN 'no_reply'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (document -> '$.data')::VARCHAR = '[]' THEN 'no_record'
            WHEN json_type(document, '$.data[0].time') = 'VARCHAR'
             AND json_type(document, '$.data[0].vals') = 'ARRAY'
             AND json_type(document, '$.data[0].no') IN ('BIGINT', 'UBIGINT')
             AND try_cast(document ->> '$.data[0].no' AS BIGINT) IS NOT NULL
             AND json_type(document, '$.head.fields') = 'ARRAY'
             AND len([f FOR f IN json_extract(document, '$.head.fields[*]')
                        IF json_type(f, '$.name') IS DISTINCT FROM 'VARCHAR']) = 0 THEN NULL
            ELSE 'missing_key' END AS reason
FROM parsed
