WITH headers AS (
    SELECT response_id, json_extract(document, '$.head.fields[*]') AS fields
    FROM ${judged_responses}
)
SELECT response_id, generate_subscripts(fields, 1)::INT - 1 AS field_pos,
       unnest(fields) ->> '$.name' AS name
FROM headers
WHERE len([f FOR f IN fields IF json_type(f, '$.name') IS DISTINCT FROM 'VARCHAR']) = 0
