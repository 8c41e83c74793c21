SELECT device_id, modality, count(*) AS records, count(mm) AS usable,
    min(mm) AS min_mm, max(mm) AS max_mm, avg(mm) AS mean_mm, stddev_samp(mm) AS stddev_mm,
    list(mm ORDER BY mm)[(count(mm) + 1) // 2] AS median_mm,
    list(mm ORDER BY mm)[(count(mm) * 95 + 99) // 100] AS p95_mm
FROM {{records}}
GROUP BY device_id, modality
