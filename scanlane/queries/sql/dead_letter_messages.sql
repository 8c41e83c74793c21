SELECT message_id, max(attempt) AS last_attempt, arg_max(outcome, attempt) AS reason,
    count(*) AS failures, min(delivered_at) AS first_failed_at, max(delivered_at) AS last_failed_at,
    sum(octet_length(data))::BIGINT AS wasted_bytes
FROM {{outcomes}}
GROUP BY message_id
HAVING NOT bool_or(ack) AND last_attempt >= 5
