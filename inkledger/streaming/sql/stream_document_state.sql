SELECT id, change_id, user_id, document_name, status, updated,
       count(DISTINCT CASE WHEN status = 'signed' THEN updated END) OVER (PARTITION BY id) AS times_signed,
       min(CASE WHEN status = 'signed' THEN updated END) OVER (PARTITION BY id) AS first_signed
FROM document_feed WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed DESC NULLS LAST, change_id DESC) = 1
