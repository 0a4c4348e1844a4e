-- Per id, the input's earliest batch row that is new, unrepeated in its batch and owned by nobody or one of `owners`.
SELECT id, owner_id, document_name, created_time AS created, updated_time AS updated,
       strptime(dataloader, '%Y%m%d') + INTERVAL '8 hours 10 minutes' AS added, original_filename, s3_id
FROM (SELECT * FROM {{with_batch_times:{{input}}}} QUALIFY count(*) OVER (PARTITION BY id, dataloader) = 1)
WHERE id IS NOT NULL
  AND id NOT IN (SELECT id FROM stored_documents)
  AND (owner_id IS NULL OR owner_id IN (SELECT id FROM owners))
QUALIFY dataloader = min(dataloader) OVER (PARTITION BY id)
