SELECT CASE grouping(signed_month, subscription_type) WHEN 0 THEN 'month_and_type' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       signed_month, subscription_type, count(*) AS document_count, count(DISTINCT owner_id) AS owner_count
FROM (SELECT strftime(updated, '%Y-%m') AS signed_month, subscription_type, owner_id
      FROM stored_documents d LEFT JOIN stored_users u ON u.id = d.owner_id
      WHERE updated IS NOT NULL)
GROUP BY ROLLUP (signed_month, subscription_type)
