-- The distinct stored records, with their days and whether their values are sound.
SELECT *,
    (processed_at AT TIME ZONE 'UTC')::DATE AS processed_day,
    CASE WHEN regexp_full_match(study_date, '\d{4}-\d{2}-\d{2}') AND study_date >= '0001'
        THEN try_cast(study_date AS DATE) END AS study_day,
    coalesce(modality IN ('CT', 'MRI', 'US'), false) AS known_modality,
    CASE WHEN isfinite(slice_thickness) AND slice_thickness > 0 THEN slice_thickness END AS mm
FROM (SELECT DISTINCT * FROM imaging_records)
