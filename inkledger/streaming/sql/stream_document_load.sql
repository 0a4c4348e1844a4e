WITH owners AS (SELECT id FROM stored_users)
SELECT * FROM {{loadable_documents:document_batches}}
