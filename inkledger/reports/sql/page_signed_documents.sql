WITH current_rows AS (
    SELECT * FROM document_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed DESC NULLS LAST, change_id DESC) = 1
),
ranked AS (
    SELECT id, owner, changed, row_number() OVER (PARTITION BY owner ORDER BY changed DESC NULLS LAST, id) - 1 AS ahead
    FROM current_rows WHERE status = 'signed' AND owner IS NOT NULL
)
SELECT id, owner, changed, ahead // 30 + 1 AS page, CAST(ahead % 30 + 1 AS INTEGER) AS position,
       max(ahead // 30 + 1) OVER (PARTITION BY owner) AS total_pages
FROM ranked
