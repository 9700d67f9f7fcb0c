WITH readings AS (SELECT payload_id AS id, column_name, reading FROM ${message_readings})
SELECT payload_id, station_id, date_trunc('second', received_at) AS timestamp_utc,
       wide.* EXCLUDE (id)
FROM station_messages LEFT JOIN ${observation_layout} AS wide ON id = payload_id
WHERE payload_id IN (SELECT payload_id FROM ${ingest_status} WHERE status = 'ok')
