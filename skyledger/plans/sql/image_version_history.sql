WITH served AS (
    SELECT DISTINCT url, run_id, content_sha256, content_bytes
    FROM ${download_results} WHERE outcome = 'saved'
), changes AS (
    SELECT *, content_sha256 IS DISTINCT FROM
              lag(content_sha256) OVER (PARTITION BY url ORDER BY run_id) AS is_new
    FROM served
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY url ORDER BY run_id)::INT AS version FROM changes
)
SELECT url, version, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS runs,
       content_sha256, content_bytes,
       lead(min(run_id)) OVER (PARTITION BY url ORDER BY version) AS replaced_by_run_id
FROM numbered GROUP BY url, version, content_sha256, content_bytes
