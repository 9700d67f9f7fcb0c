SELECT run_id, page_rank, img_pos, page.url AS page_url, src, link.url
FROM ${harvest_links} AS link JOIN ${gate_pages} AS page USING (run_id, page_rank)
