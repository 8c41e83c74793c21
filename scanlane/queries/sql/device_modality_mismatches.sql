WITH usable AS (SELECT * FROM {{records}} WHERE device_id <> '' AND known_modality),
usual AS (
    SELECT device_id, modality AS usual_modality,
        count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS usual_share
    FROM usable GROUP BY device_id, modality
)
SELECT event_id, processed_at, device_id, modality, usual_modality, usual_share
FROM usable JOIN usual USING (device_id)
WHERE usual_share > 0.5 AND modality <> usual_modality
