SELECT request_id,
    'generated:intake' || id_suffix || ':1:' || md5('intake' || id_suffix || ':1')[:16] AS event_id,
    received_at AS processed_at,
    (received_at AT TIME ZONE 'UTC')::DATE AS processed_day,
    patient_id, modality, study_date, slice_thickness, device_id
FROM {{published requests}}
