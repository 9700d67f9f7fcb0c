SELECT payload_id, token_pos, key, value FROM ${map_fields}
QUALIFY token_pos = max(token_pos) OVER (PARTITION BY payload_id, key)
