SELECT id, updated, first_received, CAST(min(run_end - updated) // 86400 + 1 AS INTEGER) AS days_needed
FROM {{signing_runs}}
WHERE epoch_us(first_received) < run_end * 1000000 AND updated < run_end
GROUP BY id, updated, first_received
HAVING NOT bool_or(updated > run_end - 604800)
