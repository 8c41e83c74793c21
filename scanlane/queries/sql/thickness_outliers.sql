WITH usable AS (SELECT * FROM {{records}} WHERE mm IS NOT NULL),
medians AS (
    SELECT device_id, modality, list(mm ORDER BY mm)[(count(*) + 1) // 2] AS median_mm
    FROM usable GROUP BY device_id, modality
)
SELECT event_id, processed_at, device_id, modality, slice_thickness, median_mm,
    if(mm > median_mm, 'high', 'low') AS direction
FROM usable JOIN medians USING (device_id, modality)
WHERE mm > 8 * median_mm OR mm < median_mm / 8
