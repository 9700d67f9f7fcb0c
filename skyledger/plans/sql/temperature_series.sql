-- One usable temperature per station and time.
SELECT payload_id, station_id, timestamp_utc, temperature
FROM ${usable_archive} WHERE temperature IS NOT NULL
QUALIFY payload_id = max(payload_id) OVER (PARTITION BY station_id, timestamp_utc)
