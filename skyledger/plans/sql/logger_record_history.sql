WITH records AS (
    SELECT *, count(DISTINCT response_id) OVER copies AS polls
    FROM ${logger_records}
    WHERE logger_time IS NOT NULL AND "no" IS NOT NULL AND vals IS NOT NULL
    WINDOW copies AS (PARTITION BY station_id, "timestamp", "no")
    QUALIFY row_number() OVER (copies ORDER BY response_id DESC, record_pos) = 1
)
SELECT station_id, "timestamp", "no",
       row_number() OVER (PARTITION BY station_id
           ORDER BY logger_time DESC, "no" DESC, response_id DESC, record_pos) AS recency,
       response_id, record_pos, polls, len(list_distinct(names[:len(vals)]))::INT AS named_values
FROM records
