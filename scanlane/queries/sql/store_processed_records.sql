SELECT message_id, attempt, event_id, delivered_at AS processed_at,
    (delivered_at AT TIME ZONE 'UTC')::DATE AS processed_day,
    patient_id, modality, study_date, slice_thickness, device_id
FROM {{outcomes}}
WHERE outcome = 'processed'
