WITH changes AS (
    SELECT *, names IS DISTINCT FROM
              lag(names) OVER (PARTITION BY station_id ORDER BY polled_at, response_id) AS is_new
    FROM ${logger_records} WHERE record_pos = 0
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY station_id ORDER BY polled_at, response_id)::INT
                  AS version
    FROM changes
)
SELECT station_id, version, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       count(*) AS responses, len(names)::INT AS field_count,
       coalesce(array_to_string(names, ','), '') AS field_names
FROM numbered GROUP BY station_id, version, names
