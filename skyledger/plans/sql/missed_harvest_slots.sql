WITH covered AS (
    SELECT DISTINCT site_id, time_bucket(INTERVAL 6 HOUR, fetched_at) AS slot
    FROM ${gate_pages} WHERE page_rank = 0
)
SELECT site_id, slot + INTERVAL 6 HOUR AS gap_start,
       lead(slot) OVER (PARTITION BY site_id ORDER BY slot) AS gap_end,
       date_diff('hour', gap_start, gap_end) // 6 AS missed_slots
FROM covered
QUALIFY missed_slots > 0
