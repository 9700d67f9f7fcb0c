SELECT CASE WHEN regexp_matches(file_name, '^\.{0,2}$|[/\x00]') OR strlen(file_name) > 255
            THEN sha256(file_name) ELSE file_name END AS file_name,
       content_bytes, content_sha256
FROM ${harvest_images}
