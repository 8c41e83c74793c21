WITH waits AS (
    SELECT min(published_at) AS t, min(octet_length(m.data)) AS bytes, min(delivered_at) AS ends_at
    FROM messages m LEFT JOIN deliveries USING (message_id)
    GROUP BY message_id
)
SELECT at_time, count(t) AS backlog, coalesce(sum(bytes), 0)::BIGINT AS backlog_bytes,
    min(t) AS oldest_published_at
FROM {{hours waits}}
LEFT JOIN waits ON t <= at_time AND at_time < coalesce(ends_at, 'infinity')
GROUP BY at_time
