-- The distinct deliveries, judged with 24-hour marks and no ledger.
WITH offered AS (SELECT DISTINCT *, 86400 AS ttl_seconds, false AS seen FROM {{decoded deliveries}})
SELECT * FROM {{judged offered}}
