SELECT station_id, "timestamp", "no", count(*) AS polls,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       last(records.response_id ORDER BY polled_at, records.response_id) AS response_id,
       last(len(list_distinct(names[:len(vals)])) ORDER BY polled_at, records.response_id)::INT
           AS value_count
FROM ${logger_records} AS records WHERE record_pos = 0
GROUP BY ALL
