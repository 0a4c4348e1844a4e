SELECT owner_id, count(*) AS document_count, avg(duration) AS mean_seconds,
       quantile_cont(duration, 0.5) AS median_seconds, quantile_cont(duration, 0.9) AS p90_seconds
FROM (SELECT owner_id, floor(epoch(updated)) - floor(epoch(created)) AS duration
      FROM stored_documents WHERE owner_id IS NOT NULL AND updated >= created)
GROUP BY owner_id
