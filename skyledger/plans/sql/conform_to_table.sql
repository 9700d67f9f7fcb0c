SELECT payload_id, reason, missing_columns FROM ${ingest_checked_against_catalog}
