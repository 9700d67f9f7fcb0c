SELECT station_id, polled_at::DATE AS utc_date, count(*) AS responses,
       min(offset_s) AS offset_min_s, median(offset_s)::DOUBLE AS offset_median_s,
       max(offset_s) AS offset_max_s
FROM (
    SELECT *, (epoch(timestamp_utc) - epoch(date_trunc('second', polled_at)))::BIGINT AS offset_s
    FROM ${timed_polls}
)
GROUP BY ALL
