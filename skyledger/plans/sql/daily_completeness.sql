WITH calendar AS (SELECT list(DISTINCT timestamp_utc::DATE) FROM observation_archive),
expected AS (
    SELECT station_id, unnest((SELECT * FROM calendar)) AS utc_date,
           CASE WHEN interval_s >= 1 THEN interval_s ELSE 10 END AS step_s
    FROM stations
)
SELECT expected.station_id, utc_date, count(payload_id) AS row_count,
       ceil(86400 / step_s)::BIGINT AS expected_slots,
       count(DISTINCT floor(epoch(timestamp_utc::TIME) / step_s)) AS filled_slots,
       filled_slots / expected_slots AS completeness
FROM expected LEFT JOIN observation_archive AS stored
  ON stored.station_id = expected.station_id AND timestamp_utc::DATE = utc_date
GROUP BY expected.station_id, utc_date, step_s
