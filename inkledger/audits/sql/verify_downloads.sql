WITH findings AS (
    SELECT id, download_id, octet_length(content) AS size_bytes, sha256(content) AS sha256,
           CASE WHEN content IS NULL THEN 'failed'
                WHEN octet_length(content) = 0 THEN 'empty'
                WHEN NOT starts_with(hex(content), hex('%PDF-')) THEN 'not_pdf'
                WHEN NOT regexp_matches(right(hex(content), 2048), '^(..)*' || hex('%%EOF')) THEN 'truncated'
                ELSE 'ok' END AS verdict
    FROM document_files WHERE id IS NOT NULL
)
SELECT id, count(*) OVER (PARTITION BY id) AS attempts, download_id, verdict, size_bytes, sha256
FROM findings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY verdict = 'ok' DESC, download_id DESC) = 1
