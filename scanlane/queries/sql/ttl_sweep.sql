WITH choices AS (SELECT [60, 3600, 21600, 86400, 604800] AS seconds),
offered AS (
    SELECT DISTINCT message_id, attempt, delivered_at, id_kind, event_id, complete,
        unnest((SELECT seconds FROM choices)) AS ttl_seconds, false AS seen
    FROM {{decoded deliveries}}
)
SELECT ttl_seconds, count(*) FILTER (outcome = 'processed') AS processed,
    count(*) FILTER (outcome = 'duplicate') AS duplicates, count(*) FILTER (NOT ack) AS nacked
FROM (SELECT unnest(seconds) AS ttl_seconds FROM choices)
LEFT JOIN {{judged offered}} USING (ttl_seconds)
GROUP BY ttl_seconds
