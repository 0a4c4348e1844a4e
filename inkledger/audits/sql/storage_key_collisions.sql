WITH signings AS (SELECT * FROM document_feed WHERE status = 'signed' AND id IS NOT NULL),
keyed AS {{with_batch_columns:signings}},
shared_keys AS (
    SELECT s3_id, count(DISTINCT id) AS document_count, arg_max(id, change_id) AS survivor,
           count(DISTINCT updated) > 1 AS clock_change
    FROM keyed GROUP BY s3_id HAVING document_count > 1
)
SELECT DISTINCT s3_id, id, document_count, id = survivor AS survives, clock_change
FROM keyed JOIN shared_keys USING (s3_id)
