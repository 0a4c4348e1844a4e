SELECT response_id, position, download_id, r.id, octet_length(content) AS size_bytes
FROM {{read_search_pages}} r
JOIN (SELECT response_id, fetched_at FROM search_pages) USING (response_id)
LEFT JOIN document_files f
       ON f.id = r.id AND content IS NOT NULL AND downloaded_at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
WHERE r.id IS NOT NULL AND status = 'signed' AND updated > 1730448000 AND updated < 1731052800
