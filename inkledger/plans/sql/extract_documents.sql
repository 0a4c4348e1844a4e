WITH exportable AS (SELECT email FROM user_snapshots WHERE dataloader = '20240930' AND lower(toexport) = 'true')
SELECT * FROM {{manifest:exportable}}
