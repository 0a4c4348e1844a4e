WITH source_rows AS (
    SELECT 'temp_user' AS table_name, id IS NOT NULL AND count(*) OVER (PARTITION BY id) = 1 AS kept FROM staged_users
    UNION ALL
    SELECT 'user', true FROM stored_users
    UNION ALL
    SELECT 'document', owner_id IS NULL OR owner_id IN (SELECT id FROM stored_users) FROM stored_documents
)
SELECT table_name, column_count, count(*) FILTER (kept) AS row_count, count(*) FILTER (NOT kept) AS rejected_rows
FROM (VALUES ('temp_user', 16), ('user', 16), ('document', 8)) AS tables (table_name, column_count)
LEFT JOIN source_rows USING (table_name)
GROUP BY table_name, column_count
