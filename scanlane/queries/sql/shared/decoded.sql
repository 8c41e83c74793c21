-- Adds the id and the record as the worker reads them from data. Repeated rows stay.
WITH payloads AS (SELECT *, try(decode(data)) AS text FROM $table)
SELECT *,
    j_patient_id IS NOT NULL AND j_modality IS NOT NULL AS complete,
    CASE WHEN regexp_matches(j_patient_id, '^"|^-?\d+$') THEN j_patient_id ->> '$' END AS patient_id,
    CASE WHEN regexp_matches(j_modality, '^"|^-?\d+$') THEN j_modality ->> '$' END AS modality,
    CASE WHEN regexp_matches(j_study_date, '^"|^-?\d+$') THEN j_study_date ->> '$' END AS study_date,
    numeric_thickness AS slice_thickness,
    CASE WHEN regexp_matches(j_device_id, '^"|^-?\d+$') THEN j_device_id ->> '$' END AS device_id
FROM {{objects payloads}}
