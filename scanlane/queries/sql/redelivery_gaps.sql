WITH attempts AS (SELECT DISTINCT message_id, attempt, epoch_us(delivered_at) AS us FROM deliveries),
gaps AS (
    SELECT b.attempt, b.us - a.us AS gap
    FROM attempts a JOIN attempts b ON a.message_id = b.message_id AND a.attempt + 1 = b.attempt
)
SELECT attempt, count(*) AS pairs, min(gap) AS min_gap_us,
    list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_us, max(gap) AS max_gap_us,
    count(*) FILTER (gap >= 86400000000) AS beyond_ttl
FROM gaps
GROUP BY attempt
