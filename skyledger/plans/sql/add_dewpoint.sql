SELECT payload_id, vp, dewpoint_temp FROM ${ingest_observations}
