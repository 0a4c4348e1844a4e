SELECT s3_id, coalesce(referring, 0) AS stored_rows, size_bytes,
       CASE WHEN size_bytes IS NULL THEN 'missing_file'
            WHEN referring > 1 THEN 'shared'
            WHEN referring = 1 AND size_bytes = 0 THEN 'empty_file'
            WHEN referring = 1 THEN 'ok'
            WHEN s3_id IN (SELECT b.s3_id FROM document_batches b JOIN stored_documents USING (id)) THEN 'superseded'
            WHEN s3_id IN (SELECT b.s3_id FROM document_batches b) THEN 'not_loaded'
            ELSE 'unreferenced' END AS state
FROM archive_objects
FULL JOIN (SELECT s3_id, count(*) AS referring FROM stored_documents WHERE s3_id IS NOT NULL GROUP BY s3_id) USING (s3_id)
