SELECT request_id,
    CASE WHEN count(attempt) > 0 THEN 'delivered' WHEN count(message_id) > 0 THEN 'published'
        ELSE 'received' END AS stage,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT (message_id, attempt)) FILTER (attempt IS NOT NULL) AS deliveries,
    min(published_at) AS first_published_at, min(delivered_at) AS first_delivered_at,
    epoch_us(first_delivered_at) - epoch_us(min(received_at)) AS total_us
FROM request_history
LEFT JOIN messages USING (request_id)
LEFT JOIN deliveries USING (message_id)
GROUP BY request_id
