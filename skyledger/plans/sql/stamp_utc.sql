SELECT payload_id, received_at, date_trunc('second', received_at) AS timestamp_utc
FROM station_messages
