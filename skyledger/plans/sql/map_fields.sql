SELECT payload_id, token_pos, key, column_name, value
FROM ${message_tokens} WHERE column_name IS NOT NULL
