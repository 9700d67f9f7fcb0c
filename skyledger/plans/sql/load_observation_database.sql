WITH stored AS (
    SELECT *, [*COLUMNS(* EXCLUDE (payload_id, station_id, timestamp_utc))] AS all_values
    FROM ${ingest_observations}
)
SELECT station_id, timestamp_utc::DATE AS utc_date, count(*) AS row_count,
       min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
       sum(len([v FOR v IN all_values IF isfinite(v)]))::BIGINT AS finite_values,
       max(dewpoint_temp) FILTER (isfinite(dewpoint_temp)) AS dewpoint_max
FROM stored GROUP BY ALL
