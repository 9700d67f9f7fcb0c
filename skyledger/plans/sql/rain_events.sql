WITH starts AS (
    SELECT *, coalesce(timestamp_utc > INTERVAL 6 HOUR
        + lag(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc), true) AS is_new
    FROM ${wet_rows}
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS event
    FROM starts
)
SELECT station_id, min(timestamp_utc) AS event_start, max(timestamp_utc) AS event_end,
       count(*) AS wet_readings, sum(precipitation) AS rain_mm,
       max(precipitation) AS largest_reading_mm
FROM numbered GROUP BY station_id, event
