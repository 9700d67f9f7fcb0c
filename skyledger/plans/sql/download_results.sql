WITH latest AS (
    SELECT run_id, url, status, coalesce(content, ''::BLOB) AS content FROM image_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY run_id, url)
)
SELECT run_id, page_rank, img_pos, url, file_name, status,
       CASE WHEN url IS NULL THEN 'bad_url' WHEN status IS NULL THEN 'no_reply'
            WHEN status = 200 THEN 'saved' ELSE 'failed' END AS outcome,
       CASE WHEN outcome = 'saved' THEN octet_length(content) END AS content_bytes,
       CASE WHEN outcome = 'saved' THEN sha256(content) END AS content_sha256
FROM ${harvest_links} LEFT JOIN latest USING (run_id, url)
