WITH scanned AS (
    SELECT *, coalesce(updated > 1730448000 AND updated < 1731052800, false) AS hit
    FROM {{read_search_pages}}
    QUALIFY response_id = min(response_id) OVER (PARTITION BY organization_id, searched_email, page)
)
SELECT organization_id, searched_email, page, position, id, updated,
       bool_and(hit) OVER (PARTITION BY organization_id, searched_email ORDER BY page, position) AS reached
FROM scanned
QUALIFY hit
