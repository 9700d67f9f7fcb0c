SELECT station_id, column_name, reading, timestamp_utc, payload_id
FROM (
    SELECT *, false AS is_live FROM ${archive_readings}
    UNION ALL
    SELECT *, true FROM ${message_readings}
)
WHERE isfinite(reading) AND reading <> -7999
QUALIFY row_number() OVER (PARTITION BY station_id, column_name
                           ORDER BY timestamp_utc DESC, payload_id DESC, is_live DESC) = 1
