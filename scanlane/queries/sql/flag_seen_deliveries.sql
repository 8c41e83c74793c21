SELECT message_id, attempt, event_id, expires_at IS NOT NULL AS seen, expires_at FROM {{flagged}}
