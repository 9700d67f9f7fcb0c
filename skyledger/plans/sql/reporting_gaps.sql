WITH times AS (
    SELECT DISTINCT station_id, timestamp_utc,
           CASE WHEN interval_s >= 1 THEN interval_s ELSE 10 END AS step_s
    FROM observation_archive LEFT JOIN stations USING (station_id)
)
SELECT station_id, timestamp_utc AS gap_start,
       lead(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_s, step_s AS interval_s
FROM times
QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > step_s::BIGINT * 3000000
