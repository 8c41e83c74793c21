SELECT request_id, if(valid, 'published', 'rejected') AS status, 'intake' || id_suffix AS message_id,
    CASE WHEN valid THEN 'patient_id,modality,study_date,slice_thickness,device_id' END
        AS payload_keys,
    patient_id, modality, study_date, slice_thickness, device_id
FROM requests LEFT JOIN {{published requests}} USING (request_id)
