WITH owners AS (SELECT id FROM stored_users),
batch AS (
    SELECT * FROM {{extract_documents}}
    WHERE s3_id IS NOT NULL AND id IN (SELECT id FROM document_files WHERE content IS NOT NULL)
)
SELECT * REPLACE (TIMESTAMP '2024-11-08 16:00:00' AS added) FROM {{loadable_documents:batch}}
