SELECT message_id, attempt,
    CASE outcome WHEN 'processed' THEN 'processing_event'
        WHEN 'duplicate' THEN 'duplicate_event_skipped' ELSE 'failed_to_process' END AS action,
    CASE outcome WHEN 'processed' THEN 'INFO' WHEN 'duplicate' THEN 'WARNING' ELSE 'ERROR' END
        AS level,
    delivered_at AS ts,
    CASE WHEN ack THEN event_id END AS event_id,
    CASE WHEN outcome = 'processed' THEN patient_id END AS patient_id,
    CASE WHEN outcome = 'processed' THEN modality END AS modality,
    CASE WHEN NOT ack THEN outcome END AS error
FROM {{outcomes}}
