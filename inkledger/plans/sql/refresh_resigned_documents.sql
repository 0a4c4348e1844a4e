WITH candidates AS (
    SELECT *, timezone('US/Pacific', to_timestamp(updated)) AS signed_at
    FROM document_feed
    WHERE status = 'signed' AND updated IS NOT NULL AND owner IS NOT NULL AND document_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, change_id DESC) = 1
),
changed AS (
    SELECT d.id, d.owner_id, c.document_name, d.created, c.signed_at AS updated, d.added, c.original_filename, c.s3_id
    FROM stored_documents d JOIN {{with_batch_columns:candidates}} c USING (id)
    WHERE d.updated IS NULL OR c.signed_at > d.updated
)
SELECT *, true AS refreshed FROM changed
UNION ALL
SELECT *, false FROM stored_documents WHERE id NOT IN (SELECT id FROM changed)
