WITH names AS (SELECT ['event_id', 'patient_id', 'modality', 'study_date', 'device_id'] AS listed),
counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest((SELECT listed FROM names)) AS column_name,
            unnest([event_id, patient_id, modality, study_date, device_id]) AS value
        FROM imaging_records
    )
    GROUP BY ALL
    UNION ALL
    SELECT unnest(listed), NULL, 0 FROM names
)
SELECT column_name, sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(value = '', n, 0))::BIGINT AS empty_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(n) FILTER (value IS NOT NULL) AS top_count
FROM counts
GROUP BY column_name
