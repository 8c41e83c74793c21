SELECT DISTINCT message_id, published_at, published_at + INTERVAL 600 SECOND AS deadline
FROM messages m
WHERE NOT EXISTS (
    SELECT 1 FROM deliveries d
    WHERE d.message_id = m.message_id
        AND abs(epoch_us(delivered_at) - epoch_us(published_at)) <= 600000000
)
