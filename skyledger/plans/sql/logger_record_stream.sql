SELECT * FROM ${normalize_logger_responses}
