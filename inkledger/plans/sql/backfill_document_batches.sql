WITH signings AS (
    SELECT * FROM document_feed
    WHERE id IS NOT NULL AND status = 'signed' AND owner IN (SELECT email FROM export_emails)
),
runs AS (
    SELECT strftime(day, '%Y%m%d') AS dataloader, CAST(epoch(day) AS BIGINT) + 28800 AS run_end
    FROM generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-11-08', INTERVAL 1 DAY) AS days (day)
)
SELECT id, user_id AS owner_id, document_name, created_text AS created, updated_text AS updated, original_filename,
       s3_id, dataloader
FROM {{with_batch_columns:signings}} s JOIN runs ON s.updated > run_end - 604800 AND s.updated < run_end
QUALIFY row_number() OVER (PARTITION BY dataloader, id ORDER BY s.updated DESC, change_id DESC) = 1
