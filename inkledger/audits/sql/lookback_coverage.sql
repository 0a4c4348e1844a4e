WITH runs AS {{signing_runs}}
SELECT CAST(days AS INTEGER) AS lookback_days, (SELECT count(DISTINCT (id, updated)) FROM runs) AS signings,
       count(DISTINCT (id, updated)) FILTER (id IS NOT NULL) AS caught, count(id) AS extracted_rows,
       caught / nullif((SELECT count(DISTINCT (id, updated)) FROM runs), 0) AS caught_share
FROM range(1, 31) AS lookbacks (days)
LEFT JOIN (SELECT * FROM runs WHERE epoch_us(first_received) < run_end * 1000000 AND updated < run_end)
       ON run_end - updated < days * 86400
GROUP BY days
