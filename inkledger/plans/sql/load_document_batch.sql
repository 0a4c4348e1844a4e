WITH owners AS (SELECT id FROM stored_users),
batch AS (SELECT * FROM document_batches WHERE dataloader = '20240930')
SELECT * FROM {{loadable_documents:batch}}
