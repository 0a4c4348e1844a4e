-- A wall clock is tried 7 and 8 hours behind UTC; the kind is how many of the two read back as the same wall clock.
WITH moments AS (
    SELECT wall,
           timezone('US/Pacific', timezone('UTC', wall + INTERVAL 7 HOUR)) = wall AS summer,
           timezone('US/Pacific', timezone('UTC', wall + INTERVAL 8 HOUR)) = wall AS winter,
           wall + CASE WHEN summer THEN INTERVAL 7 HOUR ELSE INTERVAL 8 HOUR END AS utc,
           CASE WHEN summer AND winter THEN 'repeated' WHEN summer OR winter THEN 'plain' ELSE 'skipped' END AS kind
    FROM (SELECT created AS wall FROM stored_documents UNION SELECT updated FROM stored_documents)
)
SELECT id, c.utc AS created_utc, c.kind AS created_kind, u.utc AS updated_utc, u.kind AS updated_kind,
       CAST(floor(epoch(added)) - floor(epoch(u.utc)) AS BIGINT) AS load_delay_seconds
FROM stored_documents LEFT JOIN moments c ON c.wall = created LEFT JOIN moments u ON u.wall = updated
