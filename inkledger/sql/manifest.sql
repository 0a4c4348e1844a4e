-- The batch records of 8 November for the owners whose `email` is in the input.
WITH picked AS (
    SELECT * FROM {{read_search_pages}}
    WHERE status = 'signed' AND updated > 1730448000 AND updated < 1731052800
      AND owner IN (SELECT email FROM {{input}})
)
SELECT id, user_id AS owner_id, document_name, created_text AS created, updated_text AS updated, original_filename,
       s3_id, '20241108' AS dataloader
FROM {{with_batch_columns:picked}}
