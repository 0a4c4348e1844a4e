WITH wanted AS (
    SELECT d.id, d.s3_id AS old_key,
           'contracts/' || u.email || '/' || strftime(d.updated, '%m-%d-%YT%H-%M-%S') || '/' || clean_name || '.pdf' AS new_key
    FROM {{with_clean_name:stored_documents}} d JOIN stored_users u ON u.id = d.owner_id
)
SELECT id, old_key, new_key,
       CASE WHEN old_key IS NULL OR old_key NOT IN (SELECT s3_id FROM archive_objects) THEN 'no_file'
            WHEN new_key IN (SELECT s3_id FROM archive_objects)
              OR EXISTS (SELECT 1 FROM wanted other WHERE other.new_key = wanted.new_key AND other.id <> wanted.id)
            THEN 'conflict'
            ELSE 'move' END AS action
FROM wanted
WHERE new_key IS NOT NULL AND old_key IS DISTINCT FROM new_key
