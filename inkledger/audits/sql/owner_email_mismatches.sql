SELECT user_id, owner, u.email AS stored_email,
       CASE WHEN u.id IS NULL THEN 'unknown_user'
            WHEN lower(trim(owner, ' ')) = lower(trim(u.email, ' ')) THEN 'spelling'
            WHEN owner IN (SELECT email FROM stored_users) THEN 'other_user'
            ELSE 'other_address' END AS kind,
       document_count
FROM (SELECT user_id, owner, count(DISTINCT id) AS document_count
      FROM document_feed
      WHERE status = 'signed' AND id IS NOT NULL AND user_id IS NOT NULL AND owner IS NOT NULL
      GROUP BY user_id, owner)
LEFT JOIN stored_users u ON u.id = user_id
WHERE u.email IS DISTINCT FROM owner
