SELECT device_id, count(*) AS requests, count(*) FILTER (NOT valid) AS rejected,
    rejected / count(*) AS reject_rate, max(received_at) FILTER (NOT valid) AS last_rejected_at,
    rank() OVER (ORDER BY rejected DESC) AS reject_rank
FROM {{validated requests}}
GROUP BY device_id
