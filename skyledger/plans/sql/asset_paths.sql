SELECT DISTINCT url, file_name, 'images/' || file_name AS path
FROM ${harvest_links} WHERE url IS NOT NULL
