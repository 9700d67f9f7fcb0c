SELECT run_id, page_rank, img_pos, src FROM ${harvest_links} WHERE page_rank = 0
