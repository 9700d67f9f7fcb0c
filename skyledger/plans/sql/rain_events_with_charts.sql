WITH charts AS (
    SELECT site_id, run_id, img_pos, fetched_at, saved.url, content_sha256
    FROM ${download_results} AS saved JOIN ${gate_pages} USING (run_id, page_rank)
    WHERE page_rank = 0 AND outcome = 'saved'
)
SELECT station_id, event_start, rain_mm, run_id, fetched_at AS chart_time, url AS chart_url,
       content_sha256
FROM ${rain_events}
LEFT JOIN stations USING (station_id)
LEFT JOIN charts ON charts.site_id = stations.site_id
                AND fetched_at BETWEEN event_start - INTERVAL 12 HOUR AND event_start
QUALIFY row_number() OVER (
    PARTITION BY station_id, event_start ORDER BY fetched_at DESC, run_id DESC, img_pos) = 1
