WITH orphans AS (
    SELECT id, owner_id, CAST(strptime(min(dataloader), '%Y%m%d') AS DATE) AS held_since
    FROM document_batches
    WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM stored_documents)
      AND owner_id IS NOT NULL AND owner_id NOT IN (SELECT id FROM stored_users)
    GROUP BY id, owner_id
),
arrivals AS (
    SELECT id AS owner_id, CAST(strptime(min(dataloader), '%Y%m%d') AS DATE) AS arrived_on
    FROM (SELECT id, dataloader FROM user_snapshots GROUP BY id, dataloader HAVING count(*) = 1)
    GROUP BY id
)
SELECT id, owner_id, held_since,
       CASE WHEN arrived_on IS NOT NULL THEN greatest(held_since, arrived_on) END AS released_on,
       CAST(released_on - held_since AS INTEGER) AS days_held
FROM orphans LEFT JOIN arrivals USING (owner_id)
