SELECT DISTINCT message_id, id_kind, event_id, complete,
    patient_id, modality, study_date, slice_thickness, device_id
FROM {{decoded messages}}
