SELECT response_id, station_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'error' END AS status,
       reason,
       CASE WHEN reason IS NULL THEN document ->> '$.data[0].time' END AS "timestamp",
       CASE WHEN reason IS NULL THEN (document ->> '$.data[0].no')::BIGINT END AS "no"
FROM ${judged_responses}
