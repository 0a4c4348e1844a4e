WITH signings AS (SELECT DISTINCT * FROM document_feed WHERE status = 'signed')
SELECT change_id, id, s3_id FROM {{with_batch_columns:signings}}
