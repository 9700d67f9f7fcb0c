-- The archive's non-null readings, one row each.
UNPIVOT observation_archive
ON COLUMNS(* EXCLUDE (payload_id, station_id, timestamp_utc))
INTO NAME column_name VALUE reading
