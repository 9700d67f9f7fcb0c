SELECT payload_id, token_pos, column_name, value, reading
FROM ${message_tokens} WHERE column_name IS NOT NULL
