WITH versions AS (
    SELECT event_id, message_id, attempt, delivered_at AS processed_at,
        patient_id, modality, study_date, slice_thickness, device_id
    FROM {{outcomes}}
    WHERE outcome = 'processed'
    UNION ALL BY NAME
    SELECT * FROM imaging_records
)
SELECT event_id, message_id, attempt,
    CASE WHEN message_id IS NULL THEN 'kept'
        WHEN event_id IN (SELECT event_id FROM imaging_records) THEN 'updated'
        ELSE 'inserted' END AS merge_action,
    processed_at, patient_id, modality, study_date, slice_thickness, device_id
FROM versions
QUALIFY event_id IS NULL
    OR row_number() OVER (PARTITION BY event_id ORDER BY processed_at DESC, message_id NULLS LAST) = 1
