WITH compared AS (
    SELECT coalesce(s.id, u.id) AS id,
           concat_ws(',',
               CASE WHEN s.access_rights IS DISTINCT FROM u.access_rights THEN 'access_rights' END,
               CASE WHEN s.application IS DISTINCT FROM u.application THEN 'application' END,
               CASE WHEN s.banned IS DISTINCT FROM u.banned THEN 'banned' END,
               CASE WHEN s.created_at IS DISTINCT FROM u.created_at THEN 'created_at' END,
               CASE WHEN s.created_at_datetime IS DISTINCT FROM u.created_at_datetime THEN 'created_at_datetime' END,
               CASE WHEN s.email IS DISTINCT FROM u.email THEN 'email' END,
               CASE WHEN s.full_name IS DISTINCT FROM u.full_name THEN 'full_name' END,
               CASE WHEN s.ip IS DISTINCT FROM u.ip THEN 'ip' END,
               CASE WHEN s.last_login IS DISTINCT FROM u.last_login THEN 'last_login' END,
               CASE WHEN s.last_login_datetime IS DISTINCT FROM u.last_login_datetime THEN 'last_login_datetime' END,
               CASE WHEN s.status IS DISTINCT FROM u.status THEN 'status' END,
               CASE WHEN s.subscription_status IS DISTINCT FROM u.subscription_status THEN 'subscription_status' END,
               CASE WHEN s.subscription_type IS DISTINCT FROM u.subscription_type THEN 'subscription_type' END,
               CASE WHEN s.toexport IS DISTINCT FROM u.toexport THEN 'toexport' END) AS differences,
           CASE WHEN count(*) OVER (PARTITION BY coalesce(s.id, u.id)) > 1 THEN 'reject'
                WHEN u.id IS NULL THEN 'insert'
                WHEN s.id IS NULL THEN 'keep'
                WHEN differences <> '' THEN 'update'
                ELSE 'same' END AS action
    FROM (SELECT * FROM staged_users WHERE id IS NOT NULL) s FULL JOIN stored_users u ON s.id = u.id
)
SELECT DISTINCT id, action, CASE WHEN action = 'update' THEN differences END AS changed_columns FROM compared
