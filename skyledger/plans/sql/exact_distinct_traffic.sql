-- The true numbers that the traffic sketches estimate.
WITH periods AS (
    SELECT *, 'hour' AS level, date_trunc('hour', received_at) AS period_start FROM station_messages
    UNION ALL
    SELECT *, 'day', received_at::DATE FROM station_messages
    UNION ALL
    SELECT *, 'all', min(received_at::DATE) OVER () FROM station_messages
)
SELECT level, period_start, count(*) AS messages, count(DISTINCT station_id) AS distinct_stations,
       count(DISTINCT body) AS distinct_bodies
FROM periods GROUP BY ALL
