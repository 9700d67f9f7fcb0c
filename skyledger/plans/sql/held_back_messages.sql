WITH arrivals AS (
    SELECT station_id, date_trunc('second', received_at) AS timestamp_utc,
           CASE WHEN interval_s >= 1 THEN interval_s ELSE 10 END AS step_s,
           count(DISTINCT body) AS bodies
    FROM station_messages LEFT JOIN stations USING (station_id) GROUP BY ALL
)
SELECT station_id, timestamp_utc,
       lag(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS previous_arrival,
       least(bodies, round(epoch(timestamp_utc - previous_arrival) / step_s)::BIGINT) - 1
           AS held_back,
       timestamp_utc - to_seconds(held_back * step_s) AS first_due_at
FROM arrivals
QUALIFY previous_arrival IS NOT NULL AND held_back > 0
