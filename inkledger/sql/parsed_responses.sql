-- Both kinds of response, with `records` null unless the body is JSON with a data array.
SELECT source, response_id, organization_id, searched_email, page, fetched_at,
       CASE WHEN json_type(parsed, '$.data') = 'ARRAY' THEN json_extract(parsed, '$.data[*]') END AS records,
       CASE WHEN json_type(parsed, '$.data') = 'ARRAY'
             AND regexp_full_match(json_extract_string(parsed, '$.meta.pagination.total_pages'), '-?[0-9]+')
            THEN TRY_CAST(json_extract_string(parsed, '$.meta.pagination.total_pages') AS BIGINT) END AS total_pages
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed
    FROM (SELECT 'members' AS source, * FROM member_pages
          UNION ALL BY NAME
          SELECT 'search' AS source, * FROM search_pages)
)
