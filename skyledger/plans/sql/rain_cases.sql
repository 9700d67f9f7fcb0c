-- Every hour with a rain measurement whose next hour has one too.
WITH hours AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS hour_start,
           max(precipitation) > 0 AS wet
    FROM ${usable_archive} WHERE precipitation >= 0 GROUP BY ALL
)
SELECT now.station_id, now.hour_start, now.wet AS wet_now, later.wet AS wet_next
FROM hours AS now JOIN hours AS later
  ON later.station_id = now.station_id AND later.hour_start = now.hour_start + INTERVAL 1 HOUR
