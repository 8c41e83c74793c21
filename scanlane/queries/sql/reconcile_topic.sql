WITH named AS (
    SELECT DISTINCT request_id, message_id, try(decode(data)) AS body
    FROM messages WHERE request_id IS NOT NULL
)
SELECT request_id,
    CASE
        WHEN max(r.valid) IS NULL THEN 'orphan'
        WHEN NOT max(r.valid) THEN CASE WHEN count(message_id) > 0 THEN 'unexpected' END
        WHEN count(message_id) = 0 THEN 'missing'
        WHEN bool_or(
            list_unique(m.keys) <> 5
            OR (m.patient_id, m.modality, m.study_date, m.slice_thickness, m.device_id)
            IS DISTINCT FROM (r.patient_id, r.modality, r.study_date, r.slice_thickness, r.device_id)
        ) THEN 'altered'
        WHEN count(message_id) > 1 THEN 'repeated'
    END AS finding,
    count(message_id) AS messages
FROM {{validated request_history}} r FULL JOIN {{validated named}} m USING (request_id)
GROUP BY request_id
HAVING finding IS NOT NULL
