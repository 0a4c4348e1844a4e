SELECT id, owner_id, document_name, created, updated, original_filename, s3_id,
       min(dataloader) AS first_dataloader, max(dataloader) AS last_dataloader,
       count(DISTINCT dataloader) AS batches, count(*) AS copies
FROM document_batches
GROUP BY ALL
