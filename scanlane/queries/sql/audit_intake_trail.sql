WITH answers AS {{answered}}
SELECT request_id, 'received_event' AS action, 'INFO' AS level, received_at AS ts,
    patient_id, modality, NULL AS message_id, NULL AS error
FROM answers
UNION ALL
SELECT request_id, 'published_event', 'INFO', published_at, patient_id, NULL, message_id, NULL
FROM answers WHERE message_id IS NOT NULL
UNION ALL
SELECT request_id, 'failed_to_publish_event', 'ERROR', received_at, NULL, NULL, NULL,
    'failed to publish event'
FROM answers WHERE message_id IS NULL
