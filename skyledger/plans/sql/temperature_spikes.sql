SELECT *, lag(temperature) OVER series AS previous_temperature,
       lead(temperature) OVER series AS next_temperature
FROM ${temperature_series}
WINDOW series AS (PARTITION BY station_id ORDER BY timestamp_utc)
QUALIFY lag(timestamp_utc) OVER series >= timestamp_utc - INTERVAL 2 HOUR
    AND lead(timestamp_utc) OVER series <= timestamp_utc + INTERVAL 2 HOUR
    AND (round(temperature - previous_temperature, 6) > 5
         AND round(temperature - next_temperature, 6) > 5
      OR round(temperature - previous_temperature, 6) < -5
         AND round(temperature - next_temperature, 6) < -5)
