SELECT * FROM ${ingest_observations}
