SELECT payload_id, station_id, received_at,
       regexp_replace(
           try(decode(body)), '^[\t-\r\x1c-\x1f\x{85}\pZ]+|[\t-\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'
       ) AS text
FROM station_messages
