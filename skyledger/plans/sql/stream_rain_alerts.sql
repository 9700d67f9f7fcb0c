WITH wet AS (
    SELECT DISTINCT station_id, timestamp_utc, reading FROM ${message_readings}
    WHERE column_name = 'precipitation' AND isfinite(reading) AND reading > 0
), windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) - to_minutes(unnest([0, 15, 30, 45]))
                  AS window_start
    FROM wet
)
SELECT station_id, window_start, count(*) AS wet_readings, round(sum(reading), 6) AS rain_mm
FROM windowed GROUP BY ALL HAVING rain_mm >= 2
