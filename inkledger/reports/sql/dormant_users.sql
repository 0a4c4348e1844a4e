SELECT u.id, email, subscription_type, (1727164800 - nullif(last_login, 0)) // 86400 AS idle_days,
       count(d.id) AS document_count, max(d.updated) AS last_signed_at
FROM stored_users u LEFT JOIN stored_documents d ON d.owner_id = u.id
WHERE subscription_status = 'active' AND coalesce(last_login, 0) <= 1727164800 - 90 * 86400
GROUP BY ALL
