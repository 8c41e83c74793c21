WITH counts AS (SELECT device_id, processed_day, count(*) AS n FROM {{records}} GROUP BY ALL),
calendar AS (
    SELECT device_id, unnest(generate_series(
        min(counts.processed_day), (SELECT max(processed_day) FROM counts), INTERVAL 1 DAY
    ))::DATE AS processed_day
    FROM counts WHERE device_id <> '' GROUP BY device_id
),
days AS (
    SELECT device_id, processed_day, coalesce(n, 0) AS records
    FROM calendar LEFT JOIN counts USING (device_id, processed_day)
)
SELECT *,
    (lag(records, 7) OVER device + lag(records, 14) OVER device
        + lag(records, 21) OVER device + lag(records, 28) OVER device) / 4 AS baseline,
    if(records > baseline, 'spike', 'drop') AS direction
FROM days
WINDOW device AS (PARTITION BY device_id ORDER BY processed_day)
QUALIFY abs(records - baseline) > 3 * sqrt(greatest(baseline, 1))
