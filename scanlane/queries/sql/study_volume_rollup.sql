SELECT 3 - bit_count(grouping(study_month, modality, device_id))::INTEGER AS depth,
    study_month, modality, device_id, count(*) AS records,
    count(DISTINCT nullif(patient_id, '')) AS patients
FROM (SELECT *, study_day::VARCHAR AS day_text, day_text[1:7] AS study_month FROM {{records}})
GROUP BY ROLLUP (study_month, modality, device_id)
HAVING count(*) > 0
