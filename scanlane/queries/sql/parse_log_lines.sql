WITH formats(action, keys, pattern) AS (VALUES
    ('worker_started', [], '$()()()'),
    ('received_event', ['patient_id', 'modality'], ' patient_id=(.*?) modality=(.*?)$()'),
    ('published_event', ['patient_id', 'message_id'], ' patient_id=(.*?) message_id=(.*?)$()'),
    ('processing_event', ['event_id', 'patient_id', 'modality'],
        ' event_id=(.*?) patient_id=(.*?) modality=(.*?)$'),
    ('duplicate_event_skipped', ['event_id'], ' event_id=(.*?)$()()'),
    ('failed_to_publish_event', ['error'], ' error=(.*?)$()()'),
    ('failed_to_process', ['error'], ' error=(.*?)$()()')
),
entries AS (
    SELECT *, '(?s)^' || action || pattern AS whole, [
        regexp_extract(message, whole, 1),
        regexp_extract(message, whole, 2),
        regexp_extract(message, whole, 3)
    ] AS vals
    FROM {{log_heads}} JOIN formats ON action = split_part(message, ' ', 1)
    WHERE regexp_matches(message, whole)
)
SELECT log_file, line_no, ts, level, action,
    vals[list_position(keys, 'event_id')] AS event_id,
    vals[list_position(keys, 'patient_id')] AS patient_id,
    vals[list_position(keys, 'modality')] AS modality,
    vals[list_position(keys, 'message_id')] AS message_id,
    vals[list_position(keys, 'error')] AS error
FROM entries
