SELECT station_id, polled_at::DATE AS utc_date, count(*) AS polls,
       count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (reason = 'no_reply') AS no_reply,
       count(*) FILTER (reason = 'bad_json') AS bad_json,
       count(*) FILTER (reason = 'no_record') AS no_record,
       count(*) FILTER (reason = 'missing_key') AS missing_key,
       count(*) FILTER (http_status <> 200) AS http_errors,
       count(DISTINCT ("timestamp", "no")) FILTER (status = 'ok') AS records
FROM ${logger_response_status}
JOIN (SELECT DISTINCT response_id, polled_at, http_status FROM logger_responses) USING (response_id)
GROUP BY ALL
