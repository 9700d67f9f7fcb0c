SELECT payload_id, station_id, received_at,
       lag(payload_id) OVER copies AS previous_payload_id,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER copies) AS delay_us
FROM station_messages
WINDOW copies AS (PARTITION BY station_id, body ORDER BY received_at, payload_id)
QUALIFY delay_us <= 60000000
