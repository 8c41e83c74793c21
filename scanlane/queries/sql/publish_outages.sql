WITH ordered AS (
    SELECT *, count(message_id) OVER turns AS run, lead(received_at) OVER turns AS next_at,
        row_number() OVER turns AS turn
    FROM {{answered}}
    WINDOW turns AS (ORDER BY received_at, request_id)
)
SELECT arg_min(request_id, turn) AS first_request_id, arg_max(request_id, turn) AS last_request_id,
    min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS failed,
    last(next_at ORDER BY turn) AS recovered_at
FROM ordered
WHERE message_id IS NULL
GROUP BY run
