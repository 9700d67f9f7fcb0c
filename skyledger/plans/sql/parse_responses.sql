SELECT response_id, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
       CASE WHEN json_type(document, '$.head.fields') = 'ARRAY'
            THEN json_array_length(document, '$.head.fields')::INT END AS fields,
       CASE WHEN json_type(document, '$.data') = 'ARRAY'
            THEN json_array_length(document, '$.data')::INT END AS records
FROM ${judged_responses}
