WITH not_outdated AS (
    SELECT * FROM {{newest_snapshot_rows}} s
    WHERE NOT EXISTS (SELECT 1 FROM stored_users u WHERE u.id = s.id AND u.dataloader > s.dataloader)
)
SELECT * FROM {{merged_users:not_outdated}}
