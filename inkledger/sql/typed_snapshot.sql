-- The input's all-text snapshot rows with the types of the user table.
WITH readings AS (
    SELECT text,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN TRY_CAST(bare AS BIGINT) END AS number,
           CASE WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]([01]\d|2[0-3]):[0-5]\d)?')
                 AND NOT starts_with(bare, '0000')
                THEN timezone('UTC', TRY_CAST(bare || CASE WHEN length(bare) = 19 THEN '+00:00' ELSE '' END AS TIMESTAMPTZ))
           END AS moment,
           CASE WHEN lower(bare) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(bare) IN ('false', 'f', 'no', 'n', '0') THEN false END AS flag
    FROM (SELECT DISTINCT text, trim(text, ' ') AS bare
          FROM (SELECT unnest([last_login, created_at, last_login_datetime, created_at_datetime, toexport]) AS text
                FROM {{input}}))
)
SELECT nullif(id, '') AS id, nullif(full_name, '') AS full_name, nullif(email, '') AS email,
       nullif(status, '') AS status, a.number AS last_login, nullif(access_rights, '') AS access_rights,
       nullif(banned, '') AS banned, nullif(ip, '') AS ip, nullif(application, '') AS application,
       b.number AS created_at, nullif(subscription_status, '') AS subscription_status,
       nullif(subscription_type, '') AS subscription_type, c.moment AS last_login_datetime,
       d.moment AS created_at_datetime, e.flag AS toexport, dataloader
FROM {{input}} AS landed
LEFT JOIN readings a ON a.text = landed.last_login
LEFT JOIN readings b ON b.text = landed.created_at
LEFT JOIN readings c ON c.text = landed.last_login_datetime
LEFT JOIN readings d ON d.text = landed.created_at_datetime
LEFT JOIN readings e ON e.text = landed.toexport
