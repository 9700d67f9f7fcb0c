-- The first record of each accepted response whose time can be put on the UTC clock.
SELECT response_id, station_id, polled_at,
       logger_time - to_minutes(utc_offset_min) AS timestamp_utc
FROM ${logger_records} JOIN stations USING (station_id)
WHERE record_pos = 0 AND timestamp_utc IS NOT NULL
