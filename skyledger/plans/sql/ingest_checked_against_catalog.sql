WITH sent AS (SELECT payload_id, column_name FROM ${message_readings}),
needed AS (
    SELECT * FROM sent
    UNION SELECT payload_id, 'dewpoint_temp' FROM sent WHERE column_name = 'vp'
    UNION SELECT payload_id, 'timestamp_utc' FROM station_messages
), checked AS (
    SELECT payload_id, count(*) AS needs,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (
               column_name NOT IN (
                   SELECT column_name FROM target_columns WHERE table_name = 'weather_10sec')
           ) AS lacking
    FROM needed GROUP BY payload_id
)
SELECT payload_id, station_id,
       CASE WHEN judged.reason IS NULL AND lacking IS NULL THEN 'ok' ELSE 'error' END AS status,
       coalesce(judged.reason, CASE WHEN lacking IS NOT NULL THEN 'unknown_column' END) AS reason,
       CASE WHEN judged.reason IS NULL THEN lacking END AS missing_columns,
       CASE WHEN judged.reason IS NULL AND lacking IS NULL THEN needs ELSE 0 END::INT
           AS columns_written
FROM ${ingest_status} AS judged JOIN checked USING (payload_id)
