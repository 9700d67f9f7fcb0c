WITH usable AS (
    SELECT payload_id, column_name, reading FROM ${message_readings}
    WHERE isfinite(reading) AND reading <> -7999
)
SELECT station_id, date_trunc('hour', received_at) AS hour_start,
       count(DISTINCT payload_id) AS messages,
       count(DISTINCT payload_id) FILTER (status = 'ok') AS accepted,
       avg(reading) FILTER (column_name = 'temperature') AS temperature_mean,
       max(reading) FILTER (column_name = 'windspdmax') AS gust_max,
       sum(reading) FILTER (column_name = 'precipitation') AS rain_mm
FROM station_messages
JOIN ${ingest_status} USING (payload_id, station_id)
LEFT JOIN usable USING (payload_id)
GROUP BY ALL
