SELECT * FROM {{typed_snapshot:user_snapshots}} WHERE dataloader = '20240930'
