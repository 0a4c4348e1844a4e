-- Each signing with the ends of the first 32 days' runs from when it was both made and received.
SELECT id, updated, first_received,
       unnest(range(0, 32)) * 86400 + greatest(epoch_us(first_received) // 1000000, updated) // 86400 * 86400 + 28800
           AS run_end
FROM (SELECT id, updated, min(received_at) AS first_received
      FROM document_feed WHERE status = 'signed' AND id IS NOT NULL AND updated IS NOT NULL GROUP BY id, updated)
