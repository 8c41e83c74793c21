SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS processed_day, count(*) AS rows_before,
    count(DISTINCT r) AS rows_after, count(DISTINCT event_id) AS event_ids,
    min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
FROM imaging_records r
GROUP BY processed_day
