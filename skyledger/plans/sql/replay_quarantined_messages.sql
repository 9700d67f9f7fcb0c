SELECT payload_id, stored.station_id, timestamp_utc, reason IS NOT NULL AS replayed,
       stored.* EXCLUDE (payload_id, station_id, timestamp_utc)
FROM ${ingest_observations} AS stored JOIN ${ingest_checked_against_catalog} USING (payload_id)
