WITH signings AS (SELECT * FROM {{read_search_pages}} WHERE status = 'signed'),
known AS (
    SELECT DISTINCT s3_id, id, sha256
    FROM {{with_batch_columns:signings}} s JOIN {{verify_downloads}} d USING (id)
    WHERE verdict = 'ok'
),
uploads AS (
    SELECT *, row_number() OVER (PARTITION BY s3_id ORDER BY modified_at DESC, upload_id DESC) AS age
    FROM archive_uploads
),
sound AS (
    SELECT s3_id, upload_id, id FROM uploads JOIN known USING (s3_id, sha256)
    QUALIFY row_number() OVER (PARTITION BY s3_id ORDER BY age, id) = 1
),
counted AS (SELECT s3_id, count(*) AS documents FROM known GROUP BY s3_id)
SELECT s3_id, uploads.upload_id AS current_upload_id, coalesce(documents, 0) AS document_count,
       sound.upload_id AS sound_upload_id, id,
       CASE WHEN documents IS NULL OR sha256 IS NULL THEN 'unchecked'
            WHEN sound.upload_id = uploads.upload_id THEN 'intact'
            WHEN id IS NOT NULL THEN 'restorable' ELSE 'damaged' END AS state
FROM uploads LEFT JOIN sound USING (s3_id) LEFT JOIN counted USING (s3_id)
WHERE age = 1
