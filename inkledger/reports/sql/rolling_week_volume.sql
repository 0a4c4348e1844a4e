WITH signings AS (
    SELECT DISTINCT user_id, id, CAST(timezone('US/Pacific', to_timestamp(updated)) AS DATE) AS signed_on
    FROM document_feed WHERE status = 'signed' AND id IS NOT NULL AND user_id IS NOT NULL AND updated IS NOT NULL
)
SELECT d.user_id, d.signed_on, count(*) FILTER (s.signed_on = d.signed_on) AS day_documents,
       count(DISTINCT id) AS week_documents, (count(DISTINCT id) + 29) // 30 AS week_pages
FROM (SELECT DISTINCT user_id, signed_on FROM signings) d
JOIN signings s ON s.user_id = d.user_id AND s.signed_on BETWEEN d.signed_on - 6 AND d.signed_on
GROUP BY d.user_id, d.signed_on
