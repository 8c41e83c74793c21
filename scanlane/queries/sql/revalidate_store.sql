WITH checked AS (
    SELECT event_id, processed_at, list_filter([
        CASE WHEN patient_id IS NULL THEN 'patient_id:missing' END,
        'modality:' || CASE WHEN modality IS NULL THEN 'missing'
            WHEN NOT known_modality THEN 'not_allowed' END,
        'study_date:' || CASE WHEN study_date IS NULL THEN 'missing'
            WHEN study_day IS NULL THEN 'bad_date' END,
        'slice_thickness:' || CASE WHEN slice_thickness IS NULL THEN 'missing'
            WHEN slice_thickness <= 0 THEN 'not_positive' END,
        CASE WHEN device_id IS NULL THEN 'device_id:missing' END
    ], lambda code: code IS NOT NULL) AS codes
    FROM {{records}}
)
SELECT event_id, processed_at, array_to_string(codes, ',') AS errors,
    len(codes)::INTEGER AS error_count
FROM checked
WHERE error_count > 0
