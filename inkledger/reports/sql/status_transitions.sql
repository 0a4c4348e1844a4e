WITH stays AS (
    SELECT *
    FROM (SELECT DISTINCT id, status, updated, change_id
          FROM document_feed WHERE id IS NOT NULL AND status IS NOT NULL AND updated IS NOT NULL)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY updated, change_id)
),
steps AS (
    SELECT id, status AS from_status, lead(status) OVER history AS to_status, lead(updated) OVER history - updated AS took
    FROM stays WINDOW history AS (PARTITION BY id ORDER BY updated, change_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS document_count,
       avg(took) AS mean_seconds, max(took) AS max_seconds
FROM steps WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
