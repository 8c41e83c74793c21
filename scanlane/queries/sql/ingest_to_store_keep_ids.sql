WITH offered AS (
    SELECT request_id, request_id AS message_id, 1 AS attempt, received_at AS delivered_at,
        id_kind, event_id, true AS complete, 86400 AS ttl_seconds, false AS seen
    FROM {{published requests}}
)
SELECT request_id, coalesce(outcome, 'rejected') AS outcome, event_id
FROM requests LEFT JOIN {{judged offered}} USING (request_id)
