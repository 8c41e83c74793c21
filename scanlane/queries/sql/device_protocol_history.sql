WITH counts AS (
    SELECT device_id, modality, date_trunc('week', processed_day)::DATE AS week, mm, count(*) AS n
    FROM {{records}}
    WHERE device_id IS NOT NULL AND known_modality AND mm IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT device_id, modality, week, first(mm ORDER BY n DESC, mm) AS usual_mm, sum(n) AS n
    FROM counts GROUP BY device_id, modality, week
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, modality ORDER BY week)
        - row_number() OVER (PARTITION BY device_id, modality, usual_mm ORDER BY week) AS island
    FROM weeks
)
SELECT device_id, modality, min(week) AS valid_from,
    lead(min(week)) OVER (PARTITION BY device_id, modality ORDER BY min(week)) AS valid_to,
    usual_mm, sum(n)::BIGINT AS records
FROM islands
GROUP BY device_id, modality, usual_mm, island
