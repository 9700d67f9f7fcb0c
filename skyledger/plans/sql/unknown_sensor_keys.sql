SELECT key AS unknown_key,
       count(DISTINCT payload_id) AS messages, count(DISTINCT station_id) AS stations,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       (SELECT min(sensor_key) FROM sensor_fields
        WHERE lower(regexp_replace(sensor_key, '[^A-Za-z0-9]', '', 'g'))
            = lower(regexp_replace(key, '[^A-Za-z0-9]', '', 'g'))) AS likely_key
FROM ${message_tokens}
WHERE column_name IS NULL
  AND payload_id IN (SELECT payload_id FROM ${ingest_status} WHERE status = 'ok')
GROUP BY key
