WITH sightings AS (SELECT DISTINCT id, dataloader FROM document_batches WHERE id IS NOT NULL),
counted AS (
    SELECT dataloader,
           (SELECT count(*) FROM sightings s WHERE s.dataloader = d.dataloader) AS ids,
           (SELECT count(*) FROM sightings s WHERE s.dataloader = d.previous) AS previous_ids,
           (SELECT count(*) FROM (SELECT min(dataloader) AS since FROM sightings GROUP BY id)
            WHERE since = d.dataloader) AS first_seen,
           (SELECT count(*) FROM sightings s JOIN sightings p USING (id)
            WHERE s.dataloader = d.dataloader AND p.dataloader = d.previous) AS carried
    FROM (SELECT dataloader, lag(dataloader) OVER (ORDER BY dataloader) AS previous
          FROM document_batches GROUP BY dataloader) d
)
SELECT dataloader, ids, first_seen, carried, ids - first_seen - carried AS returned, previous_ids - carried AS dropped
FROM counted
