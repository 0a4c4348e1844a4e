SELECT owner, count(DISTINCT id) AS document_count, max(updated) AS last_signed,
       (SELECT min(email) FROM export_emails WHERE lower(trim(email, ' ')) = lower(trim(owner, ' '))) AS listed_as
FROM document_feed
WHERE status = 'signed' AND id IS NOT NULL AND owner IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM export_emails WHERE email = owner)
GROUP BY owner
