SELECT message_id, attempt, device_id, modality, slice_thickness,
    if(isfinite(slice_thickness) AND slice_thickness > 0, abs(slice_thickness - center_mm) / spread_mm, NULL)
        AS score
FROM {{outcomes}}
LEFT JOIN (
    SELECT DISTINCT * FROM thickness_model WHERE NOT isnan(center_mm) AND NOT isnan(spread_mm) AND spread_mm > 0
) USING (device_id, modality)
WHERE outcome = 'processed'
