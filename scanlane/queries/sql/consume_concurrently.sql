SELECT event_id, count(*) AS deliveries,
    count(DISTINCT minute(delivered_at AT TIME ZONE 'UTC') % 2)::INTEGER AS workers,
    least(count(*) FILTER (eligible), if(event_id IS NULL, count(*), 1)) AS processed
FROM (
    SELECT DISTINCT message_id, attempt, delivered_at, event_id, complete AND id_kind <> 'bad' AS eligible
    FROM {{decoded deliveries}}
)
GROUP BY event_id
