WITH periods AS (
    SELECT station_id, duration_s,
           sum(precipitation) OVER (
               PARTITION BY station_id, duration_s ORDER BY epoch_us(timestamp_utc)
               RANGE duration_s::BIGINT * 1000000 - 1 PRECEDING) AS total
    FROM (SELECT *, unnest([600, 3600, 86400]) AS duration_s FROM ${wet_rows})
)
SELECT station_id, duration_s, max(total) AS rain_mm FROM periods GROUP BY ALL
