-- The mean usable temperature per station and hour.
SELECT station_id, hour_start, temperature_mean FROM ${hourly_rollup} WHERE temperature_count > 0
