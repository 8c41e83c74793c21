WITH gaps AS (
    SELECT device_id, processed_at AS silent_from,
        lead(processed_at) OVER (PARTITION BY device_id ORDER BY processed_at) AS resumed_at,
        max(processed_at) OVER () AS last_at
    FROM imaging_records
)
SELECT device_id, silent_from, resumed_at,
    epoch_us(coalesce(resumed_at, last_at)) - epoch_us(silent_from) AS silence_us
FROM gaps
WHERE device_id <> '' AND silence_us > 172800000000
