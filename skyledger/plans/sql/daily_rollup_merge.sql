SELECT station_id, timestamp_utc::DATE AS utc_date, column_name, count(*) AS readings,
       min(reading) AS value_min, max(reading) AS value_max, avg(reading) AS value_mean
FROM (SELECT * FROM ${archive_readings} UNION ALL SELECT * FROM ${message_readings})
WHERE isfinite(reading) AND reading <> -7999
GROUP BY ALL
