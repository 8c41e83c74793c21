-- No mark is ever released here: a success of the first worker blocks its id for a day before and after it.
WITH offered AS MATERIALIZED (
    SELECT DISTINCT *, 86400 AS ttl_seconds, hour(delivered_at AT TIME ZONE 'UTC') % 2 = 1 AS is_late
    FROM {{decoded deliveries}}
),
early AS (SELECT *, false AS seen FROM offered WHERE NOT is_late),
punctual AS MATERIALIZED (SELECT * FROM {{judged early}}),
late AS (
    SELECT *,
        EXISTS (
            SELECT 1 FROM punctual p
            WHERE p.outcome = 'processed' AND p.event_id = d.event_id
                AND abs(epoch_us(p.delivered_at) - epoch_us(d.delivered_at)) < 86400000000
        ) AS seen
    FROM offered d
    WHERE is_late
)
SELECT message_id, attempt, 'punctual' AS worker, event_id, outcome, ack FROM punctual
UNION ALL
SELECT message_id, attempt, 'latecomer', event_id, outcome, ack FROM {{judged late}}
