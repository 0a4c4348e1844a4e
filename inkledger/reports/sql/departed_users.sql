SELECT *, document_count = 0 AS removable
FROM (
    SELECT id, email, (SELECT max(dataloader) FROM user_snapshots s WHERE s.id = u.id) AS last_seen,
           (SELECT count(*) FROM stored_documents d WHERE d.owner_id = u.id) AS document_count
    FROM stored_users u
    WHERE NOT EXISTS (SELECT 1 FROM user_snapshots s
                      WHERE s.id = u.id AND s.dataloader = (SELECT max(dataloader) FROM user_snapshots))
)
