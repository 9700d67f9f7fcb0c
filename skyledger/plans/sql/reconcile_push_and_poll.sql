SELECT response_id, poll.station_id, poll.timestamp_utc, temperature AS polled_temperature,
       payload_id, push.timestamp_utc AS pushed_at, reading AS pushed_temperature,
       temperature - reading AS difference
FROM ${logger_to_observations} AS poll
LEFT JOIN (SELECT * FROM ${usable_readings} WHERE column_name = 'temperature') AS push
  ON push.station_id = poll.station_id
 AND abs(epoch_us(push.timestamp_utc) - epoch_us(poll.timestamp_utc)) <= 60000000
WHERE isfinite(temperature) AND temperature <> -7999
QUALIFY row_number() OVER (
    PARTITION BY response_id
    ORDER BY abs(epoch_us(pushed_at) - epoch_us(poll.timestamp_utc)), pushed_at, payload_id) = 1
