WITH landed AS (
    SELECT id, max(updated_time) AS landed_updated, max(dataloader) AS last_dataloader
    FROM {{with_batch_times:document_batches}} WHERE id IS NOT NULL GROUP BY id
)
SELECT landed.id, landed_updated, d.updated AS stored_updated,
       CASE WHEN d.id IS NULL THEN 'missing'
            WHEN landed_updated IS NULL OR d.updated IS NULL THEN 'unknown'
            WHEN landed_updated > d.updated THEN 'stale'
            WHEN landed_updated < d.updated THEN 'ahead'
            ELSE 'current' END AS state,
       last_dataloader,
       d.id IS NULL AND last_dataloader < (SELECT max(dataloader) FROM document_batches) AS lost
FROM landed LEFT JOIN stored_documents d ON d.id = landed.id
