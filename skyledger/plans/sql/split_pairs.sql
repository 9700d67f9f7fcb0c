SELECT payload_id, token_pos, token, key, value FROM ${message_tokens}
