WITH listed AS (
    SELECT DISTINCT patient_id AS patient, true AS gone FROM imaging_records
    WHERE patient_id <> '' AND (processed_at AT TIME ZONE 'UTC')::DATE
        = (SELECT min(processed_at AT TIME ZONE 'UTC')::DATE FROM imaging_records)
),
texts AS (
    SELECT 'requests' AS table_name, body AS text, body IS NOT NULL AS filled FROM requests
    UNION ALL SELECT 'request_history', body, body IS NOT NULL FROM request_history
    UNION ALL SELECT 'messages', try(decode(data)), true FROM messages
    UNION ALL SELECT 'deliveries', try(decode(data)), true FROM deliveries
),
named AS (
    SELECT table_name, if(j_patient_id[1] = '"', j_patient_id ->> '$', NULL) AS patient,
        filled AND keys IS NULL AS broken
    FROM {{objects texts}}
    UNION ALL SELECT 'imaging_records', patient_id, false FROM imaging_records
    UNION ALL SELECT 'log_lines', regexp_extract(line, '(?s) patient_id=(.*?)( modality=| message_id=|$)', 1), false
    FROM log_lines
)
SELECT table_name, count(broken) AS rows_before, count(gone) AS erased,
    count(DISTINCT patient) FILTER (gone) AS erased_patients,
    count(broken) - count(gone) AS rows_after, count(*) FILTER (broken) AS unreadable
FROM unnest(['requests', 'request_history', 'messages', 'deliveries', 'imaging_records', 'log_lines'])
    AS every_table(table_name)
LEFT JOIN named USING (table_name)
LEFT JOIN listed USING (patient)
GROUP BY table_name
