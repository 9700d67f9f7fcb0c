SELECT run_id, page_rank, img_pos, link_no, src FROM ${harvest_links}
