SELECT response_id, poll.station_id, polled_at, coalesce(http_status = 200, false) AS poll_answered,
       payload_id, received_at
FROM logger_responses AS poll LEFT JOIN station_messages AS push
  ON push.station_id = poll.station_id
 AND received_at BETWEEN polled_at - INTERVAL 60 SECOND AND polled_at
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at DESC, payload_id DESC) = 1
