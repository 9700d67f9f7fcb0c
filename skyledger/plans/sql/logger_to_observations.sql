WITH texts AS (
    SELECT *, regexp_replace(text_value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare
    FROM ${normalize_logger_responses}
), readings AS (
    SELECT response_id AS id, column_name,
           CASE WHEN strlen(bare) = length(bare) AND regexp_full_match(bare,
               '(?i)[+-]?(nan|inf|infinity|'
               || '(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)')
           THEN replace(bare, '_', '')::DOUBLE ELSE number_value END AS reading
    FROM texts JOIN sensor_fields ON name = sensor_key
)
SELECT response_id, station_id, timestamp_utc, wide.* EXCLUDE (id)
FROM ${timed_polls} LEFT JOIN ${observation_layout} AS wide ON id = response_id
