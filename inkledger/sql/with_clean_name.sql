-- The input's rows with the file name made from `document_name`.
WITH characters AS (
    SELECT document_name, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT document_name,
                 string_split(translate(document_name, '<>:"/\|?*. ', '___________'), '') AS parts
          FROM {{input}} WHERE document_name IS NOT NULL)
),
folded_names AS (
    SELECT document_name,
           string_agg(CASE WHEN unicode(part) < 128 THEN part ELSE coalesce(folded, '') END, '' ORDER BY place) AS name
    FROM characters LEFT JOIN {{ascii_folds}} ON code = unicode(part)
    GROUP BY document_name
)
SELECT named.*, regexp_replace(substr(name, 1, 61), '[^-_.() A-Za-z0-9]', '', 'g') AS clean_name
FROM {{input}} AS named LEFT JOIN folded_names USING (document_name)
