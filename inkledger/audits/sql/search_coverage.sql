WITH wanted AS (
    SELECT email FROM user_snapshots WHERE dataloader = '20240930' AND lower(toexport) = 'true' AND email IS NOT NULL
),
searches AS (SELECT * FROM {{parsed_responses}} WHERE source = 'search'),
found AS (SELECT * FROM {{read_search_pages}}),
counted AS (
    SELECT email,
           (SELECT count(*) FROM searches WHERE searched_email = email) AS responses,
           (SELECT count(searches.records) FROM searches WHERE searched_email = email) AS good_responses,
           (SELECT count(*) FROM found WHERE searched_email = email) AS records,
           (SELECT count(*) FROM found WHERE searched_email = email AND owner IS DISTINCT FROM email) AS foreign_records
    FROM (SELECT email FROM wanted UNION SELECT searched_email FROM search_pages)
)
SELECT *, CASE WHEN responses = 0 THEN 'not_searched' WHEN email NOT IN (FROM wanted) THEN 'not_exportable'
               WHEN good_responses = 0 THEN 'failed' ELSE 'ok' END AS state
FROM counted
