WITH exams AS (
    SELECT DISTINCT patient_id, modality, study_day, study_date[1:7] AS study_month
    FROM {{records}}
    WHERE patient_id <> '' AND known_modality AND study_day IS NOT NULL
),
flagged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM exams earlier
        WHERE earlier.patient_id = e.patient_id AND earlier.modality = e.modality
            AND e.study_day - earlier.study_day BETWEEN 1 AND 30
    ) AS repeated
    FROM exams e
)
SELECT study_month, modality, count(*) AS exams, count(*) FILTER (repeated) AS repeats,
    repeats / count(*) AS repeat_rate
FROM flagged
GROUP BY study_month, modality
