SELECT payload_id, station_id, received_at, received_at::DATE AS utc_date,
       octet_length(body) AS body_bytes, sha256(body) AS body_sha256
FROM station_messages
