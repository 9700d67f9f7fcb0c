SELECT * EXCLUDE (station_id, "timestamp", "no") FROM ${normalize_logger_responses}
