SELECT message_id, count(*) AS times_processed,
    min(delivered_at) AS first_processed_at, max(delivered_at) AS last_processed_at,
    if(bool_or(event_id IS NULL), 'generated_id', 'mark_expired') AS cause
FROM {{outcomes}}
WHERE outcome = 'processed'
GROUP BY message_id
HAVING count(*) > 1
