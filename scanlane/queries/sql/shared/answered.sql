-- The valid past requests, each with its earliest message if it has one.
SELECT r.*, m.message_id, m.published_at
FROM {{validated request_history}} r
LEFT JOIN messages m USING (request_id)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY published_at, message_id) = 1
