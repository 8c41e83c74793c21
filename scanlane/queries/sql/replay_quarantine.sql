SELECT request_id, r.modality AS sent_modality, patient_id, upper(replace(r.modality, ' ', '')) AS modality,
    study_date, slice_thickness, device_id
FROM {{validated requests}} r
WHERE errors = ['modality:not_allowed']
    AND regexp_full_match(r.modality, ' *([Cc][Tt]|[Mm][Rr][Ii]|[Uu][Ss]) *')
