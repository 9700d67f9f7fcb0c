SELECT station_id, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS row_count,
       count(temperature) AS temperature_count, avg(temperature) AS temperature_mean,
       min(temperature) AS temperature_min, max(temperature) AS temperature_max,
       avg(humidity) AS humidity_mean, avg(atmospheric_pressure) AS pressure_mean,
       avg(wind_speed) AS wind_speed_mean, max(windspdmax) AS gust_max,
       sum(precipitation) AS rain_mm
FROM ${usable_archive}
GROUP BY ALL
