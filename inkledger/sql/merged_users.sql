-- The user table after merging the input's rows, less those whose id is null or repeated.
WITH valid_rows AS (
    SELECT * FROM {{input}} WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT * FROM valid_rows
UNION ALL
SELECT * FROM stored_users WHERE id NOT IN (SELECT id FROM valid_rows)
