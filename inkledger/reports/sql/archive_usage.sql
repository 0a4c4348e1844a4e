SELECT *, CAST(sum(total_bytes) OVER (PARTITION BY folder ORDER BY signed_month) AS BIGINT) AS running_bytes
FROM (
    SELECT nullif(part.folder, '') AS folder, nullif(part.year || '-' || part.month, '-') AS signed_month,
           count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
    FROM (SELECT size_bytes,
                 regexp_extract(s3_id, '^contracts/([^/]+)/(\d\d)-\d\d-(\d{4})T\d\d-\d\d-\d\d/[^/]*\.pdf$',
                                ['folder', 'month', 'year']) AS part
          FROM archive_objects)
    GROUP BY ALL
)
