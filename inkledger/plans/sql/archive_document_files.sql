SELECT s3_id, id, octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM {{extract_documents}} JOIN document_files USING (id)
WHERE s3_id IS NOT NULL AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s3_id ORDER BY download_id DESC) = 1
