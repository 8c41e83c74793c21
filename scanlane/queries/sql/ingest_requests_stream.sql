SELECT request_id, 'intake' || id_suffix AS message_id,
    patient_id, modality, study_date, slice_thickness, device_id
FROM {{published requests}}
