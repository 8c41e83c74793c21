-- The distinct deliveries with the latest expiry of the ledger's marks that cover them.
SELECT *,
    (
        SELECT max(l.expires_at) FROM ledger l
        WHERE l.event_id = d.event_id
            AND l.processed_at <= d.delivered_at AND d.delivered_at < l.expires_at
    ) AS expires_at
FROM (SELECT DISTINCT * FROM {{decoded deliveries}}) d
