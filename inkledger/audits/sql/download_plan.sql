WITH wanted AS (SELECT id, s3_id, count(*) AS extracted_rows FROM {{extract_documents}} GROUP BY id, s3_id),
files AS (
    SELECT s3_id, size_bytes, count(*) OVER (PARTITION BY s3_id) AS copies FROM archive_uploads
    QUALIFY row_number() OVER (PARTITION BY s3_id ORDER BY modified_at DESC, upload_id DESC) = 1
),
planned AS (
    SELECT id, s3_id, extracted_rows, coalesce(copies, 0) AS stored_copies, size_bytes,
           CASE WHEN id IS NULL THEN 'no_id' WHEN s3_id IS NULL THEN 'no_key' WHEN copies IS NULL THEN 'missing'
                WHEN size_bytes = 0 THEN 'empty' WHEN count(id) OVER (PARTITION BY s3_id) > 1 THEN 'shared_key'
                ELSE 'stored' END AS reason
    FROM wanted LEFT JOIN files USING (s3_id)
)
SELECT *, reason IN ('missing', 'empty', 'shared_key') AS needs_download FROM planned
