WITH signings AS (
    SELECT DISTINCT id, owner_id, updated_time AS signed_at
    FROM {{with_batch_times:document_batches}} WHERE id IS NOT NULL AND owner_id IS NOT NULL AND updated_time IS NOT NULL
),
states AS (
    SELECT *, CAST(strptime(dataloader, '%Y%m%d') AS DATE) AS snapshot_date
    FROM user_snapshots QUALIFY count(*) OVER (PARTITION BY id, dataloader) = 1
)
SELECT s.id, owner_id, signed_at,
       CASE WHEN snapshot_date IS NULL THEN 'none' WHEN snapshot_date <= signed_at THEN 'before' ELSE 'after' END AS basis,
       snapshot_date, status, banned, access_rights, subscription_status
FROM signings s LEFT JOIN states ON states.id = owner_id
QUALIFY row_number() OVER (
    PARTITION BY s.id, owner_id, signed_at
    ORDER BY snapshot_date > signed_at, abs(CAST(signed_at AS DATE) - snapshot_date)
) = 1
