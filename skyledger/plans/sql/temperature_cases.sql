-- Every hourly temperature that has another three hours later.
WITH hours AS (
    SELECT station_id, date_trunc('hour', timestamp_utc) AS hour_start, avg(temperature) AS mean
    FROM ${usable_archive} WHERE temperature BETWEEN -50 AND 60 GROUP BY ALL
)
SELECT now.station_id, now.hour_start, now.mean AS current_temperature,
       later.mean AS actual_temperature
FROM hours AS now JOIN hours AS later
  ON later.station_id = now.station_id AND later.hour_start = now.hour_start + INTERVAL 3 HOUR
