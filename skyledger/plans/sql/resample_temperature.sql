WITH points AS (
    SELECT *, lead(timestamp_utc) OVER series AS next_time,
           lead(temperature) OVER series AS next_value,
           time_bucket(INTERVAL 10 MINUTE, timestamp_utc) AS origin
    FROM ${temperature_series}
    WINDOW series AS (PARTITION BY station_id ORDER BY timestamp_utc)
), bridged AS (
    SELECT *, unnest(range(origin + INTERVAL 10 MINUTE, next_time, INTERVAL 10 MINUTE)) AS grid_time
    FROM points WHERE next_time <= timestamp_utc + INTERVAL 1 HOUR
)
SELECT station_id, timestamp_utc AS grid_time, temperature, false AS interpolated
FROM points WHERE origin = timestamp_utc
UNION ALL
SELECT station_id, grid_time,
       temperature + (next_value - temperature) * (epoch_us(grid_time) - epoch_us(timestamp_utc))
                                                / (epoch_us(next_time) - epoch_us(timestamp_utc)),
       true
FROM bridged
