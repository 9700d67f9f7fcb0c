-- The archive with null in place of every reading that is not usable.
SELECT payload_id, station_id, timestamp_utc,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (payload_id, station_id, timestamp_utc)))
            THEN nullif(COLUMNS(* EXCLUDE (payload_id, station_id, timestamp_utc)), -7999)
       END AS "\0"
FROM observation_archive
