WITH extracted_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {{extract_users}}),
staged AS {{typed_snapshot:extracted_text}}
SELECT * FROM {{merged_users:staged}}
