SELECT dataloader, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(updated_time) AS first_updated, max(updated_time) AS last_updated
FROM {{with_batch_times:document_batches}}
GROUP BY dataloader
