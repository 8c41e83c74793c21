WITH gaps AS (
    SELECT *, processed_at > lag(processed_at) OVER device + INTERVAL 1800 SECOND AS opens
    FROM {{records}}
    WHERE device_id <> ''
    WINDOW device AS (PARTITION BY device_id ORDER BY processed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY processed_at) AS session
    FROM gaps
)
SELECT device_id, min(processed_at) AS started_at, max(processed_at) AS ended_at, count(*) AS records
FROM numbered
GROUP BY device_id, session
