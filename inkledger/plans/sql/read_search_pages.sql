SELECT response_id, CAST(position AS INTEGER) AS position, organization_id, searched_email, page,
       record ->> 'id' AS id, record ->> 'user_id' AS user_id, record ->> 'owner' AS owner,
       record ->> 'document_name' AS document_name, record ->> 'original_filename' AS original_filename,
       record ->> 'status' AS status,
       CASE WHEN regexp_full_match(record ->> 'created', '[0-9]+') THEN TRY_CAST(record ->> 'created' AS BIGINT) END AS created,
       CASE WHEN regexp_full_match(record ->> 'updated', '[0-9]+') THEN TRY_CAST(record ->> 'updated' AS BIGINT) END AS updated,
       CASE WHEN regexp_full_match(record ->> 'changed', '[0-9]+') THEN TRY_CAST(record ->> 'changed' AS BIGINT) END AS changed
FROM (SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS position
      FROM {{parsed_responses}} WHERE source = 'search')
