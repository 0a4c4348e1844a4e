WITH cells AS (
    SELECT 'user_snapshots' AS table_name, *
    FROM user_snapshots UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataloader))))
    UNION ALL
    SELECT 'document_batches', *
    FROM document_batches UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dataloader))))
),
readable AS (
    SELECT dataloader,
           unnest(['last_login', 'created_at', 'last_login_datetime', 'created_at_datetime', 'toexport']) AS column_name,
           unnest([count(last_login), count(created_at), count(last_login_datetime), count(created_at_datetime),
                   count(toexport)]) AS readable_values
    FROM {{typed_snapshot:user_snapshots}} GROUP BY dataloader
    UNION ALL
    SELECT dataloader, unnest(['created', 'updated']), unnest([count(created_time), count(updated_time)])
    FROM {{with_batch_times:document_batches}} GROUP BY dataloader
)
SELECT table_name, dataloader, column_name, count(*) AS row_count, count(*) - count(cell) AS null_values,
       count(*) FILTER (cell = '') AS empty_values, count(DISTINCT cell) AS distinct_values,
       CAST(max(length(cell)) AS INTEGER) AS max_length,
       coalesce(count(*) FILTER (cell <> '') - any_value(readable_values), 0) AS unreadable_values
FROM cells LEFT JOIN readable USING (dataloader, column_name)
GROUP BY table_name, dataloader, column_name
