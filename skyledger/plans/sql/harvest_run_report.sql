WITH runs AS (
    SELECT run_id, count(*) FILTER (page_rank = 0 AND status = 200) > 0 AS has_chart,
           count(*) FILTER (page_rank = 1 AND status = 200) > 0 AS has_satellite
    FROM chart_pages GROUP BY run_id
)
SELECT run_id,
       CASE WHEN NOT has_chart THEN 'chart_page_failed'
            WHEN NOT has_satellite THEN 'satellite_page_failed'
            WHEN count(outcome) = 0 THEN 'no_links' ELSE 'ok' END AS verdict,
       count(*) FILTER (page_rank = 0) AS chart_links,
       count(*) FILTER (page_rank = 1) AS satellite_links,
       count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome <> 'saved') AS not_saved,
       coalesce(sum(content_bytes), 0)::BIGINT AS bytes_saved
FROM runs LEFT JOIN ${download_results} USING (run_id)
GROUP BY run_id, has_chart, has_satellite
