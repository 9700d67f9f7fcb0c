SELECT payload_id, token_pos, station_id, token,
       CASE WHEN key IS NULL THEN 'malformed_pair'
            WHEN column_name IS NULL THEN 'unknown_key'
            WHEN reading IS NULL THEN 'bad_number'
            WHEN token_pos < max(token_pos) OVER (PARTITION BY payload_id, key) THEN 'overridden'
       END AS fault
FROM ${message_tokens}
QUALIFY fault IS NOT NULL
