SELECT patient_id, event_id, processed_at, modality, study_date, slice_thickness, device_id,
    min(processed_at) OVER (PARTITION BY patient_id) AS first_processed_at
FROM imaging_records
WHERE patient_id <> ''
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY processed_at DESC, event_id DESC) = 1
