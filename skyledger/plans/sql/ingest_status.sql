WITH failures AS (
    SELECT payload_id,
           arg_min(CASE WHEN key IS NULL THEN 'malformed_pair' ELSE 'bad_number' END, token_pos)
               AS reason
    FROM ${message_tokens}
    WHERE key IS NULL OR (column_name IS NOT NULL AND reading IS NULL)
    GROUP BY payload_id
    UNION ALL
    SELECT payload_id, 'bad_encoding' FROM ${decode_payloads} WHERE text IS NULL
)
SELECT payload_id, station_id,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN reason IS NULL THEN 200 ELSE 500 END AS http_status,
       reason
FROM station_messages LEFT JOIN failures USING (payload_id)
