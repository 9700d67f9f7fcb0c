SELECT file_name, count(*) AS downloads, count(DISTINCT url) AS urls,
       count(DISTINCT content_sha256) AS contents,
       last(url ORDER BY run_id, page_rank, img_pos) AS winning_url
FROM ${download_results} WHERE outcome = 'saved'
GROUP BY file_name HAVING urls >= 2
