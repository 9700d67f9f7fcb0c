SELECT file_name, run_id, url, content_bytes, content_sha256
FROM ${download_results} WHERE outcome = 'saved'
QUALIFY row_number() OVER (
    PARTITION BY file_name ORDER BY run_id DESC, page_rank DESC, img_pos DESC) = 1
