SELECT station_id, received_at::DATE AS utc_date,
       station_id IN (SELECT station_id FROM stations) AS registered,
       count(*) AS messages,
       count(*) FILTER (status = 'ok') AS accepted,
       count(*) FILTER (reason = 'bad_encoding') AS bad_encoding,
       count(*) FILTER (reason = 'malformed_pair') AS malformed_pair,
       count(*) FILTER (reason = 'bad_number') AS bad_number,
       count(reason) / count(*) AS reject_rate,
       sum(octet_length(body))::BIGINT AS body_bytes
FROM station_messages JOIN ${ingest_status} USING (payload_id, station_id)
GROUP BY station_id, utc_date
