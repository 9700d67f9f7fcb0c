SELECT station_id, response_id, record_pos, "timestamp", "no", len(vals)::INT AS value_count
FROM ${logger_records}
WHERE logger_time IS NOT NULL AND "no" IS NOT NULL AND vals IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id ORDER BY logger_time DESC, "no" DESC, response_id DESC, record_pos) = 1
