SELECT response_id, station_id, polled_at,
       lag("no") OVER (PARTITION BY station_id ORDER BY polled_at, response_id) AS previous_no,
       "no",
       CASE WHEN "no" = previous_no THEN 'repeat' WHEN "no" < previous_no THEN 'reset'
            ELSE 'skip' END AS fault,
       try_cast(greatest("no"::HUGEINT - previous_no - 1, 0) AS BIGINT) AS missed_records
FROM ${logger_records} WHERE record_pos = 0
QUALIFY "no" <> previous_no::HUGEINT + 1
