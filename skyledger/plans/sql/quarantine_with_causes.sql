WITH causes AS (
    SELECT payload_id, token_pos, token, key AS sensor_key, value AS bad_value
    FROM ${message_tokens}
    WHERE key IS NULL OR (column_name IS NOT NULL AND reading IS NULL)
    QUALIFY token_pos = min(token_pos) OVER (PARTITION BY payload_id)
)
SELECT payload_id, station_id, received_at, reason, token_pos, token, sensor_key, bad_value,
       sha256(body) AS body_sha256
FROM station_messages JOIN ${ingest_status} USING (payload_id, station_id)
LEFT JOIN causes USING (payload_id)
WHERE reason IS NOT NULL
