WITH shown (refresh, table_name, dataloader, id) AS (
    SELECT 1, 'user', dataloader, id FROM stored_users
    UNION ALL SELECT 1, 'document', NULL, id FROM stored_documents
    UNION ALL SELECT 1, 'document_batch', dataloader, id FROM document_batches WHERE dataloader <> '20240930'
    UNION ALL SELECT 2, 'user', dataloader, id FROM {{upsert_users}}
    UNION ALL SELECT 2, 'document', NULL, id FROM stored_documents
    UNION ALL SELECT 2, 'document', NULL, id FROM {{load_document_batch}}
    UNION ALL SELECT 2, 'document_batch', dataloader, id FROM document_batches
)
SELECT refresh, table_name, dataloader, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM shown GROUP BY refresh, table_name, dataloader
