SELECT request_id, study_date,
    CASE WHEN regexp_full_match(study_date, '\d{4}-\d{2}-\d{2}') AND study_date >= '0001'
        THEN try_cast(study_date AS DATE) END AS study_day,
    CASE WHEN study_day IS NULL THEN 'bad_date' END AS code
FROM {{published requests}}
