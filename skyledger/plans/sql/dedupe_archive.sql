WITH versions AS (
    SELECT payload_id, station_id, timestamp_utc,
           [*COLUMNS(* EXCLUDE (payload_id, station_id, timestamp_utc))] AS all_readings
    FROM observation_archive
), moments AS (
    SELECT max(payload_id) AS payload_id, count(*) AS copies,
           count(DISTINCT all_readings) > 1 AS conflicting
    FROM versions GROUP BY station_id, timestamp_utc
)
SELECT station_id, timestamp_utc, payload_id, copies, conflicting,
       observation_archive.* EXCLUDE (payload_id, station_id, timestamp_utc)
FROM observation_archive JOIN moments USING (payload_id)
