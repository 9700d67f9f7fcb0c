WITH replies AS (
    SELECT reply_id, url, coalesce(hex(content), '') AS digits FROM image_replies WHERE status = 200
)
SELECT reply_id, url, length(digits) // 2 AS content_bytes,
       CASE WHEN digits LIKE '89504E470D0A1A0A%' THEN 'png'
            WHEN digits LIKE 'FFD8FF%' THEN 'jpeg' END AS image_format,
       CASE WHEN digits = '' THEN 'empty'
            WHEN image_format IS NULL THEN 'not_image'
            WHEN image_format = 'png' AND digits NOT LIKE '%49454E44AE426082' THEN 'truncated'
            WHEN image_format = 'jpeg' AND digits NOT LIKE '%FFD9' THEN 'truncated'
            WHEN image_format = 'jpeg' AND lower(url) LIKE '%.png' THEN 'wrong_extension'
            WHEN image_format = 'png' AND regexp_matches(lower(url), '\.jpe?g$')
                THEN 'wrong_extension'
            ELSE 'ok' END AS verdict
FROM replies
