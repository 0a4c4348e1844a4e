SELECT signed_month,
       CAST(row_number() OVER (PARTITION BY signed_month ORDER BY document_count DESC, owner_id) AS INTEGER) AS place,
       owner_id, email, document_count, document_count / sum(document_count) OVER (PARTITION BY signed_month) AS share
FROM (SELECT strftime(updated, '%Y-%m') AS signed_month, owner_id, count(*) AS document_count
      FROM stored_documents WHERE owner_id IS NOT NULL AND updated IS NOT NULL GROUP BY ALL)
LEFT JOIN stored_users ON id = owner_id
QUALIFY place <= 10
