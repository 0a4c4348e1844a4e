SELECT table_name, dataloader, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS rule,
       id AS key_value, count(*) AS row_count
FROM (SELECT 'staged_users' AS table_name, CAST(NULL AS VARCHAR) AS dataloader, id FROM staged_users
      UNION ALL SELECT 'user_snapshots', dataloader, id FROM user_snapshots
      UNION ALL SELECT 'document_batches', dataloader, id FROM document_batches)
GROUP BY table_name, dataloader, id
HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'document_batches', dataloader, 'unknown_owner', owner_id, count(*)
FROM document_batches
WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM stored_users)
GROUP BY dataloader, owner_id
