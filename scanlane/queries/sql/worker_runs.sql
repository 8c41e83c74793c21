WITH steps AS (
    SELECT log_file, ts, split_part(message, ' ', 1) AS action,
        count(*) FILTER (action = 'worker_started') OVER (PARTITION BY log_file ORDER BY line_no)
            AS run_no
    FROM {{log_heads}}
    WHERE action IN
        ('worker_started', 'processing_event', 'duplicate_event_skipped', 'failed_to_process')
)
SELECT log_file, run_no, min(ts) AS first_at, max(ts) AS last_at,
    count(*) FILTER (action = 'processing_event') AS processed,
    count(*) FILTER (action = 'duplicate_event_skipped') AS duplicates,
    count(*) FILTER (action = 'failed_to_process') AS failures
FROM steps
GROUP BY ALL
