SELECT user_id, date_trunc('hour', make_timestamp(updated * 1000000)) AS hour_start, count(*) AS signed_records,
       count(*) FILTER (received_at >= make_timestamp((updated + 604800) * 1000000)) AS late_records
FROM (SELECT DISTINCT * FROM document_feed WHERE status = 'signed' AND user_id IS NOT NULL AND updated IS NOT NULL)
GROUP BY ALL
