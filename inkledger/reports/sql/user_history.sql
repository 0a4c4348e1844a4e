WITH states AS (
    SELECT *, [email, status, access_rights, banned, subscription_status, subscription_type] AS tracked,
           CAST(strptime(dataloader, '%Y%m%d') AS DATE) AS valid_from
    FROM user_snapshots WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id, dataloader) = 1
)
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version, email, status, access_rights, banned,
       subscription_status, subscription_type, valid_from, lead(valid_from) OVER versions AS valid_to
FROM (SELECT * FROM states QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY valid_from))
WINDOW versions AS (PARTITION BY id ORDER BY valid_from)
