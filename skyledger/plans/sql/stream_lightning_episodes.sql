WITH starts AS (
    SELECT site_id, station_id, timestamp_utc, strikes, dist,
           coalesce(timestamp_utc > INTERVAL 30 MINUTE
               + lag(timestamp_utc) OVER (PARTITION BY site_id ORDER BY timestamp_utc), true)
               AS is_new
    FROM ${ingest_observations} JOIN stations USING (station_id)
    WHERE isfinite(strikes) AND strikes > 0 AND site_id IS NOT NULL
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY site_id ORDER BY timestamp_utc) AS episode
    FROM starts
)
SELECT site_id, min(timestamp_utc) AS episode_start, max(timestamp_utc) AS episode_end,
       count(*) AS reports, count(DISTINCT station_id) AS stations, sum(strikes) AS strikes,
       min(dist) FILTER (isfinite(dist) AND dist > 0) AS nearest_km
FROM numbered GROUP BY site_id, episode
