WITH extracted_users AS {{extract_users}},
exportable AS (SELECT email FROM extracted_users WHERE toexport),
extracted_documents AS (
    SELECT *,
           CASE WHEN s3_id IS NULL THEN 'no_key'
                WHEN NOT EXISTS (SELECT 1 FROM document_files f WHERE f.id = m.id AND content IS NOT NULL)
                THEN 'no_payload' END AS reason
    FROM {{manifest:exportable}} m
),
outcomes AS (
    SELECT 'user' AS entity,
           CASE WHEN coalesce(id, '') = '' THEN 'null_id'
                WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id'
                WHEN id IN (SELECT id FROM stored_users) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM extracted_users
    UNION ALL
    SELECT 'document',
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN id IN (SELECT id FROM stored_documents) THEN 'already_stored'
                WHEN count(*) OVER (PARTITION BY id, reason) > 1 THEN 'repeated_id'
                WHEN owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM {{sync_users}}) THEN 'unknown_owner'
                ELSE 'inserted' END
    FROM extracted_documents
),
lines AS (
    SELECT 'user' AS entity, unnest(['null_id', 'repeated_id', 'updated', 'inserted']) AS outcome
    UNION ALL
    SELECT 'document', unnest(['no_key', 'no_payload', 'already_stored', 'repeated_id', 'unknown_owner', 'inserted'])
)
SELECT entity, outcome, count(outcomes.outcome) AS row_count
FROM lines LEFT JOIN outcomes USING (entity, outcome)
GROUP BY entity, outcome
