WITH restore AS (SELECT max(processed_at) AS t FROM imaging_records)
SELECT event_id, max(r.processed_at) AS processed_at,
    max(r.processed_at) + to_seconds(86400) AS expires_at,
    event_id IN (
        SELECT l.event_id FROM ledger l JOIN restore ON l.processed_at <= t AND t < l.expires_at
    ) AS in_ledger
FROM imaging_records r
GROUP BY event_id
HAVING expires_at > (SELECT t FROM restore)
