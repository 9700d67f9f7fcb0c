WITH silences AS (
    SELECT station_id, received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at) AS back_at,
           epoch_us(coalesce(back_at, max(received_at) OVER ())) - epoch_us(last_heard) AS silent_us
    FROM (SELECT DISTINCT station_id, received_at FROM station_messages)
)
SELECT station_id, last_heard, back_at, back_at IS NULL AS ongoing, silent_us // 1000000 AS silent_s
FROM silences WHERE silent_us > 7200000000
