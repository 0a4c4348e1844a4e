WITH members AS (
    SELECT record,
           CAST(record ->> '$.last_login.last_login' AS BIGINT) AS login_epoch,
           CAST(coalesce(record ->> '$.last_login.created_at', record ->> 'created_at') AS BIGINT) AS created_epoch,
           timezone('US/Pacific', to_timestamp(login_epoch)) AS login_time,
           timezone('US/Pacific', to_timestamp(created_epoch)) AS created_time
    FROM (SELECT unnest(records) AS record FROM {{parsed_responses}} WHERE source = 'members')
)
SELECT record ->> 'id' AS id, record ->> 'full_name' AS full_name, record ->> 'email' AS email,
       record ->> 'status' AS status, coalesce(login_epoch, 0) AS last_login,
       record ->> 'access_rights' AS access_rights,
       CASE record ->> 'banned' WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' END AS banned,
       record ->> '$.last_login.ip' AS ip, record ->> '$.last_login.application' AS application,
       coalesce(created_epoch, 0) AS created_at,
       record ->> '$.subscription.status' AS subscription_status, record ->> '$.subscription.type' AS subscription_type,
       login_time || '-0' || ((login_epoch - CAST(epoch(login_time) AS BIGINT)) // 3600) || ':00' AS last_login_datetime,
       CASE WHEN login_epoch IS NOT NULL
            THEN created_time || '-0' || ((created_epoch - CAST(epoch(created_time) AS BIGINT)) // 3600) || ':00'
       END AS created_at_datetime,
       coalesce((record ->> 'email') IN (SELECT email FROM export_emails), false) AS toexport,
       '20241108' AS dataloader
FROM members
