WITH owners AS (SELECT id FROM stored_users)
SELECT * REPLACE (TIMESTAMP '2024-10-01 08:10:00' AS added) FROM {{loadable_documents:document_batches}}
