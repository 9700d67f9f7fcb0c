WITH totals AS (
    SELECT station_id, count(*) AS total FROM ${ingest_status} WHERE status = 'ok' GROUP BY ALL
)
SELECT station_id, column_name, count(*) AS sent,
       count(*) FILTER (isfinite(reading) AND reading <> -7999) AS usable,
       min(timestamp_utc) AS first_seen, max(timestamp_utc) AS last_seen,
       count(*) / any_value(total) AS sent_share
FROM ${message_readings} JOIN totals USING (station_id)
GROUP BY ALL
