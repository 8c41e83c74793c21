-- A complete message with a usable id is acknowledged at once, so only the others come again.
WITH offered AS (
    SELECT DISTINCT *, published_at + to_seconds(600 * (attempt - 1)) AS delivered_at,
        86400 AS ttl_seconds, false AS seen
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS attempt FROM {{decoded messages}})
    WHERE attempt = 1 OR NOT complete OR id_kind = 'bad'
)
SELECT message_id, attempt AS attempts, outcome, delivered_at, NOT ack AS dead_letter
FROM {{judged offered}}
WHERE ack OR attempt = 5
QUALIFY attempt = min(attempt) OVER (PARTITION BY message_id)
