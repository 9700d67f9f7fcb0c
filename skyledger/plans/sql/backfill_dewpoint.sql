WITH readings AS (SELECT payload_id AS id, column_name, reading FROM ${archive_readings})
SELECT payload_id, station_id, timestamp_utc, observation_archive.vp, dewpoint_temp
FROM observation_archive LEFT JOIN ${observation_layout} ON id = payload_id
