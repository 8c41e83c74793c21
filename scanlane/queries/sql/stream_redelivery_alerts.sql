SELECT time_bucket(INTERVAL 15 MINUTE, delivered_at, 'UTC') - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS deliveries,
    count(*) FILTER (attempt > 1) AS redeliveries, redeliveries / count(*) AS redelivery_rate
FROM (SELECT DISTINCT message_id, attempt, delivered_at, unnest([0, 15, 30, 45]) AS earlier FROM deliveries)
GROUP BY window_start
HAVING redeliveries * 4 > count(*)
