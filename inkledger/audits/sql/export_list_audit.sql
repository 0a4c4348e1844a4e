SELECT e.email, entries, count(*) FILTER (u.email = e.email) AS exact_users,
       count(*) FILTER (u.email <> e.email) AS near_users,
       CASE WHEN exact_users > 1 THEN 'shared' WHEN exact_users = 1 THEN 'ok'
            WHEN near_users > 0 THEN 'near_miss' ELSE 'unknown' END AS verdict
FROM (SELECT email, count(*) AS entries FROM export_emails WHERE email IS NOT NULL GROUP BY email) e
LEFT JOIN stored_users u ON lower(trim(u.email, ' ')) = lower(trim(e.email, ' '))
GROUP BY e.email, entries
