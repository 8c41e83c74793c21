-- The distinct deliveries, judged with 24-hour marks on top of the ledger.
WITH offered AS (SELECT *, 86400 AS ttl_seconds, expires_at IS NOT NULL AS seen FROM {{flagged}})
SELECT * FROM {{judged offered}}
