WITH runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY station_id, column_name
                              ORDER BY timestamp_utc, payload_id)
         - row_number() OVER (PARTITION BY station_id, column_name, reading + 0.0
                              ORDER BY timestamp_utc, payload_id) AS run
    FROM ${usable_readings}
    WHERE column_name IN ('temperature', 'humidity', 'atmospheric_pressure')
)
SELECT column_name, first(payload_id ORDER BY timestamp_utc, payload_id) AS first_payload_id,
       station_id, min(timestamp_utc) AS start_time, max(timestamp_utc) AS end_time,
       count(*) AS readings, reading AS stuck_value
FROM runs GROUP BY station_id, column_name, reading, run
HAVING readings >= 4 AND end_time >= start_time + INTERVAL 3 HOUR
