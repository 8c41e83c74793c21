SELECT *
FROM (
    SELECT event_id, processed_at, expires_at FROM ledger
    UNION ALL
    SELECT event_id, delivered_at, free_at FROM {{outcomes_with_ledger}}
    WHERE outcome = 'processed' AND event_id IS NOT NULL
)
WHERE expires_at > (SELECT coalesce(max(delivered_at), '-infinity') FROM deliveries)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY expires_at DESC, processed_at DESC) = 1
