WITH tally AS (
    SELECT source, organization_id, searched_email, page, count(*) AS fetched, count(records) AS good,
           max(max(total_pages)) OVER (PARTITION BY source, organization_id, searched_email) AS declared_pages
    FROM {{parsed_responses}}
    GROUP BY source, organization_id, searched_email, page
)
SELECT source, organization_id, searched_email, CAST(sum(fetched) AS BIGINT) AS responses,
       CAST(sum(fetched - good) AS BIGINT) AS bad_responses, declared_pages,
       len(range(declared_pages)) - count(*) FILTER (good > 0 AND page BETWEEN 1 AND declared_pages) AS missing_pages,
       count(*) FILTER (good > 1) AS repeated_pages,
       coalesce(missing_pages = 0, false) AS complete
FROM tally
GROUP BY source, organization_id, searched_email, declared_pages
