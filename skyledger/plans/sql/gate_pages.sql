SELECT DISTINCT run_id, page_rank, site_id, fetched_at, url
FROM chart_pages
WHERE page_rank IN (0, 1)
  AND run_id IN (SELECT run_id FROM chart_pages WHERE page_rank = 0 AND status = 200)
  AND run_id IN (SELECT run_id FROM chart_pages WHERE page_rank = 1 AND status = 200)
