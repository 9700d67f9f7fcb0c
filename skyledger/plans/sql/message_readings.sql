-- The readings of accepted messages, one row each.
SELECT payload_id, station_id, date_trunc('second', received_at) AS timestamp_utc, column_name,
       arg_max(reading, token_pos) AS reading
FROM ${message_tokens}
WHERE column_name IS NOT NULL
  AND payload_id IN (SELECT payload_id FROM ${ingest_status} WHERE status = 'ok')
GROUP BY ALL
