WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT source, row_number() OVER () AS number, record
    FROM (SELECT source, unnest(records) AS record FROM {{parsed_responses}})
),
fields (source, number, path, content) AS (
    SELECT source, number, CAST(NULL AS VARCHAR), record FROM numbered
    UNION ALL
    SELECT source, number, concat_ws('.', fields.path, entry.key), entry.value
    FROM fields, json_each(CASE WHEN json_type(content) = 'OBJECT' THEN content ELSE '{}' END) AS entry
)
SELECT source, path,
       CASE json_type(content) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(DISTINCT number) AS records, count(DISTINCT number) / any_value(total) AS share
FROM fields JOIN (SELECT source, count(*) AS total FROM numbered GROUP BY source) USING (source)
WHERE path IS NOT NULL
GROUP BY ALL
