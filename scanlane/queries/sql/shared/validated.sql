-- Adds the record as intake reads it from body, its errors and the flag valid.
WITH bodies AS (SELECT *, body AS text FROM $table),
typed AS (
    SELECT *,
        CASE WHEN j_patient_id[1] = '"' THEN j_patient_id ->> '$' END AS patient_id,
        CASE WHEN j_modality[1] = '"' THEN j_modality ->> '$' END AS modality,
        CASE WHEN j_study_date[1] = '"' THEN j_study_date ->> '$' END AS study_date,
        CASE j_thickness WHEN 'true' THEN 1 WHEN 'false' THEN 0 ELSE numeric_thickness END
            AS slice_thickness,
        CASE WHEN j_device_id[1] = '"' THEN j_device_id ->> '$' END AS device_id
    FROM {{objects bodies}}
)
SELECT *,
    CASE WHEN keys IS NULL THEN ['body:malformed'] ELSE list_filter([
        'patient_id:' || CASE WHEN j_patient_id IS NULL THEN 'missing'
            WHEN patient_id IS NULL THEN 'wrong_type' END,
        'modality:' || CASE WHEN j_modality IS NULL THEN 'missing'
            WHEN coalesce(modality, '') NOT IN ('CT', 'MRI', 'US') THEN 'not_allowed' END,
        'study_date:' || CASE WHEN j_study_date IS NULL THEN 'missing'
            WHEN study_date IS NULL THEN 'wrong_type' END,
        'slice_thickness:' || CASE WHEN j_thickness IS NULL THEN 'missing'
            WHEN slice_thickness IS NULL THEN 'wrong_type'
            WHEN slice_thickness <= 0 THEN 'not_positive' END,
        'device_id:' || CASE WHEN j_device_id IS NULL THEN 'missing'
            WHEN device_id IS NULL THEN 'wrong_type' END
    ], lambda error: error IS NOT NULL) END AS errors,
    len(errors) = 0 AS valid
FROM typed
