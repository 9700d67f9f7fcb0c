SELECT * EXCLUDE (station_id, timestamp_utc, dewpoint_temp) FROM ${ingest_observations}
