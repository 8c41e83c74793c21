SELECT request_id, 'recovery' || id_suffix AS message_id,
    patient_id, modality, study_date, slice_thickness, device_id
FROM {{published request_history}} ANTI JOIN messages USING (request_id)
