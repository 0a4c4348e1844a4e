WITH judged AS (
    SELECT *, coalesce(http_status = 200, false) AS succeeded,
           succeeded AND NOT (endpoint = 'download' AND document_id IS NULL) AND row_number() OVER (
               PARTITION BY organization_id, endpoint, searched_email, page, document_id, document_updated,
                            coalesce(http_status = 200, false),
                            CASE WHEN endpoint <> 'download' THEN CAST(called_at AS DATE) END
               ORDER BY called_at, call_id) > 1 AS repeated
    FROM service_calls
)
SELECT organization_id, date_trunc('hour', called_at) AS hour_start, count(*) AS calls,
       greatest(count(*) - 500, 0) AS over_limit, count(*) FILTER (NOT succeeded) AS failed_calls,
       count(*) FILTER (repeated AND endpoint = 'download') AS repeated_downloads,
       count(*) FILTER (repeated AND endpoint <> 'download') AS repeated_pages,
       count(*) FILTER (repeated OR NOT succeeded) AS wasted_calls,
       min(CASE WHEN regexp_full_match(rate_remaining, '[0-9]{1,9}') THEN TRY_CAST(rate_remaining AS BIGINT) END)
           AS min_remaining
FROM judged
GROUP BY 1, 2
