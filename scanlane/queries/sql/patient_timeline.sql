SELECT *, (row_number() OVER patient)::INTEGER AS visit_no,
    (study_day - lag(study_day) OVER patient)::INTEGER AS days_since_previous,
    lag(modalities) OVER patient AS previous_modalities
FROM (
    SELECT patient_id, study_day, count(*) AS records,
        string_agg(DISTINCT modality, ',' ORDER BY modality) AS modalities
    FROM {{records}}
    WHERE patient_id <> '' AND known_modality AND study_day IS NOT NULL
    GROUP BY patient_id, study_day
)
WINDOW patient AS (PARTITION BY patient_id ORDER BY study_day)
