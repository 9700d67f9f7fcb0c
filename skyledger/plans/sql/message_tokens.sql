-- Every token of every message that is valid UTF-8, with its key, column and number.
WITH tokens AS (
    SELECT payload_id, station_id, received_at,
           unnest(parts) AS token, generate_subscripts(parts, 1) - 1 AS token_pos
    FROM (SELECT *, string_split(text, ',') AS parts FROM ${decode_payloads})
), pairs AS (
    SELECT *,
           CASE WHEN len(string_split(token, '=')) = 2 THEN split_part(token, '=', 1) END AS key,
           CASE WHEN key IS NOT NULL THEN split_part(token, '=', 2) END AS value,
           regexp_replace(value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM tokens
)
SELECT payload_id, station_id, received_at, token_pos::INT AS token_pos, token, key, value,
       column_name,
       CASE WHEN strlen(bare) = length(bare) AND regexp_full_match(bare,
           '(?i)[+-]?(nan|inf|infinity|'
               || '(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)')
       THEN replace(bare, '_', '')::DOUBLE END AS reading
FROM pairs LEFT JOIN sensor_fields ON key = sensor_key
