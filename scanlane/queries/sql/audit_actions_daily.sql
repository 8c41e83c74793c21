WITH answers AS {{answered}},
trail AS (
    SELECT received_at AS ts, 'received_event' AS action FROM answers
    UNION ALL
    SELECT coalesce(published_at, received_at),
        if(message_id IS NULL, 'failed_to_publish_event', 'published_event')
    FROM answers
    UNION ALL
    SELECT delivered_at, CASE outcome WHEN 'processed' THEN 'processing_event'
        WHEN 'duplicate' THEN 'duplicate_event_skipped' ELSE 'failed_to_process' END
    FROM {{outcomes}}
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS audit_day, action,
    CASE WHEN action LIKE 'failed%' THEN 'ERROR' WHEN action LIKE 'duplicate%' THEN 'WARNING'
        ELSE 'INFO' END AS level,
    count(*) AS steps
FROM trail
GROUP BY ALL
