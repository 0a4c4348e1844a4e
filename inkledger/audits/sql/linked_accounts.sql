WITH RECURSIVE pairs AS (
    SELECT DISTINCT id AS user_id, nullif(lower(trim(email, ' ')), '') AS address
    FROM (SELECT id, email FROM stored_users
          UNION SELECT id, email FROM user_snapshots
          UNION SELECT user_id, owner FROM document_feed)
    WHERE id IS NOT NULL
),
reach (user_id, other) AS (
    SELECT user_id, user_id FROM pairs
    UNION
    SELECT reach.user_id, b.user_id FROM reach JOIN pairs a ON a.user_id = other JOIN pairs b USING (address)
)
SELECT reach.user_id, min(other) AS group_id, count(DISTINCT other) AS group_users,
       count(DISTINCT address) AS group_addresses
FROM reach JOIN pairs ON pairs.user_id = other
GROUP BY reach.user_id
