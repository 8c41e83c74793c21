SELECT message_id, max(o.attempt) + 1 AS attempt,
    (SELECT max(delivered_at) FROM deliveries) AS delivered_at,
    arg_max(outcome, o.attempt) AS last_outcome, arg_max(octet_length(data), o.attempt) AS data_bytes
FROM {{outcomes}} o
GROUP BY message_id
HAVING NOT bool_or(ack)
