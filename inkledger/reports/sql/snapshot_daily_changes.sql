WITH dates AS (
    SELECT dataloader AS later, lag(dataloader) OVER (ORDER BY dataloader) AS earlier
    FROM user_snapshots GROUP BY dataloader QUALIFY earlier IS NOT NULL
),
compared AS (
    SELECT earlier, later, id, count(*) FILTER (dataloader = earlier) AS old_rows,
           count(*) FILTER (dataloader = later) AS new_rows
    FROM dates JOIN user_snapshots ON dataloader IN (earlier, later)
    WHERE id IS NOT NULL
    GROUP BY earlier, later, id HAVING old_rows <= 1 AND new_rows <= 1
),
cells AS (
    SELECT * FROM user_snapshots UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id, dataloader))))
)
SELECT later AS dataloader, id, 'id' AS column_name, CASE WHEN old_rows = 0 THEN 'added' ELSE 'removed' END AS kind,
       CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
FROM compared WHERE old_rows <> new_rows
UNION ALL
SELECT later, c.id, o.column_name, 'changed', o.cell, n.cell
FROM compared c
JOIN cells o ON o.id = c.id AND o.dataloader = earlier
JOIN cells n ON n.id = c.id AND n.dataloader = later AND n.column_name = o.column_name
WHERE o.cell IS DISTINCT FROM n.cell
