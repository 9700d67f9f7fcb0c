-- Resolves links that have a path, on pages whose address has a host and a path.
WITH links AS (
    SELECT run_id, page_rank, img_pos, src,
           regexp_replace(src, '^[\x00-\x20]+', '') AS stripped,
           lower(regexp_extract(url, '^[^:]*:')) AS page_scheme,
           CASE WHEN lower(stripped) ^@ page_scheme AND NOT lower(stripped) ^@ (page_scheme || '//')
                THEN stripped[length(page_scheme) + 1:] ELSE stripped END AS link,
           CASE WHEN link = stripped AND regexp_matches(link, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN ''
                WHEN link LIKE '//%' THEN regexp_extract(url, '^[^:]*:')
                WHEN link LIKE '/%' THEN regexp_extract(url, '^[^:]*://[^/?#]*')
                ELSE regexp_extract(url, '^[^?#]*/') END || link AS joined,
           regexp_extract(joined, '(?s)^([^:]*://[^/?#]*)([^?#]*)(.*)', ['origin', 'path', 'rest'])
               AS part
    FROM ${page_images} JOIN ${gate_pages} USING (run_id, page_rank)
    WHERE (page_rank = 0 AND lower(src) LIKE '%.png' AND split_part(src, '/', -1) LIKE 'IDY%')
       OR (page_rank = 1 AND lower(src) LIKE '%.jpg')
)
SELECT run_id, page_rank, img_pos,
       row_number() OVER (PARTITION BY run_id ORDER BY page_rank, img_pos)::INT AS link_no, src,
       CASE WHEN part.origin <> '' AND regexp_full_match(
                split_part(part.origin, '@', -1), '([^][]|\[[^][]*\])*')
            THEN part.origin || list_reduce(
                ['']::VARCHAR[] || string_split(part.path, '/')[2:],
                lambda kept, segment: CASE segment WHEN '.' THEN kept
                                           WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                                           ELSE kept || '/' || segment END
            ) || part.rest END AS url,
       CASE WHEN url IS NOT NULL THEN split_part(url, '/', -1) END AS file_name
FROM links
