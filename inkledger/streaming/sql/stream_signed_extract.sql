WITH signings AS (
    SELECT DISTINCT * FROM document_feed
    WHERE id IS NOT NULL AND updated IS NOT NULL AND status = 'signed' AND owner IN (SELECT email FROM export_emails)
)
SELECT change_id, id, user_id AS owner_id, document_name, created_text AS created, updated_text AS updated,
       original_filename, s3_id, strftime(received_at, '%Y%m%d') AS dataloader
FROM {{with_batch_columns:signings}}
