WITH listings AS (
    SELECT source, organization_id, searched_email, coalesce(max(total_pages), 1) AS declared,
           coalesce(list(page) FILTER (records IS NOT NULL), []) AS arrived
    FROM {{parsed_responses}} GROUP BY ALL
),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY source, organization_id, searched_email ORDER BY page) AS run
    FROM (SELECT *, unnest(generate_series(1, declared)) AS page FROM listings)
    WHERE NOT list_contains(arrived, page)
)
SELECT source, organization_id, searched_email, min(page) AS first_page, max(page) AS last_page
FROM missing GROUP BY source, organization_id, searched_email, run
