SELECT time_bucket(INTERVAL 1 HOUR, delivered_at, 'UTC') AS hour_start, count(*) AS deliveries,
    count(*) FILTER (outcome = 'processed') AS processed,
    count(*) FILTER (outcome = 'duplicate') AS duplicate,
    count(*) FILTER (outcome = 'missing_field') AS missing_field,
    count(*) FILTER (outcome = 'bad_id') AS bad_id,
    count(*) FILTER (outcome = 'undecodable') AS undecodable,
    avg((NOT ack)::INTEGER) AS nack_rate
FROM {{outcomes}}
GROUP BY hour_start
