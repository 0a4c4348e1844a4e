WITH owners AS {{sync_users}},
exportable AS (SELECT email FROM {{extract_users}} WHERE toexport),
batch AS (
    SELECT * FROM {{manifest:exportable}}
    WHERE s3_id IS NOT NULL AND id IN (SELECT id FROM document_files WHERE content IS NOT NULL)
)
SELECT d.*, owners.email AS owner_email, owners.dataloader AS owner_dataloader
FROM (SELECT * FROM stored_documents
      UNION ALL
      SELECT * REPLACE (TIMESTAMP '2024-11-08 16:00:00' AS added) FROM {{loadable_documents:batch}}) d
LEFT JOIN owners ON owners.id = d.owner_id
