-- Each user's typed row from the newest snapshot that holds their id exactly once.
SELECT *
FROM (SELECT * FROM {{typed_snapshot:user_snapshots}}
      WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id, dataloader) = 1)
QUALIFY dataloader = max(dataloader) OVER (PARTITION BY id)
