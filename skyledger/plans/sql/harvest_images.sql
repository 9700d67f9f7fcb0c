WITH downloaded AS (SELECT * FROM ${latest_asset_per_name})
SELECT * FROM downloaded
UNION ALL
SELECT file_name, NULL, NULL, octet_length(content), sha256(content)
FROM stored_images ANTI JOIN downloaded USING (file_name)
