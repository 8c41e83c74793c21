WITH days AS (
    SELECT errors, (received_at AT TIME ZONE 'UTC')::DATE AS received_day,
        count(*) OVER (PARTITION BY received_day) AS day_total
    FROM {{validated requests}}
)
SELECT received_day, split_part(error, ':', 1) AS field, split_part(error, ':', 2) AS code,
    count(*) AS violations, count(*) / max(day_total) AS request_share
FROM (SELECT *, unnest(errors) AS error FROM days)
GROUP BY ALL
