WITH judged AS MATERIALIZED {{outcomes}}
SELECT d.message_id, d.attempt, d.event_id,
    w.message_id AS winner_message_id, w.attempt AS winner_attempt,
    concat_ws(',',
        CASE WHEN d.patient_id IS DISTINCT FROM w.patient_id THEN 'patient_id' END,
        CASE WHEN d.modality IS DISTINCT FROM w.modality THEN 'modality' END,
        CASE WHEN d.study_date IS DISTINCT FROM w.study_date THEN 'study_date' END,
        CASE WHEN d.slice_thickness IS DISTINCT FROM w.slice_thickness THEN 'slice_thickness' END,
        CASE WHEN d.device_id IS DISTINCT FROM w.device_id THEN 'device_id' END
    ) AS changed_fields
FROM judged d JOIN judged w ON d.winner_turn = w.turn
WHERE d.outcome = 'duplicate' AND changed_fields <> ''
