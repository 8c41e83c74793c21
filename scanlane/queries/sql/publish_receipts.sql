SELECT request_id, if(message_id IS NULL, 'error', 'published') AS status, message_id,
    CASE WHEN message_id IS NULL THEN 'failed to publish event' END AS message
FROM {{answered}}
