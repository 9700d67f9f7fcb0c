-- The station days that have a usable temperature, humidity and wind speed.
SELECT station_id, timestamp_utc::DATE AS utc_date, avg(temperature) AS temperature_mean,
       avg(humidity) AS humidity_mean, avg(wind_speed) AS wind_speed_mean
FROM ${usable_archive}
GROUP BY ALL HAVING least(count(temperature), count(humidity), count(wind_speed)) > 0
