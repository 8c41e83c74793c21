SELECT message_id, attempt, delivered_at, event_id,
    CASE WHEN id_kind = 'generated' THEN
        concat_ws(':', 'generated', message_id, attempt, md5(message_id || ':' || attempt)[:16]) END
        AS generated_id,
    outcome, ack
FROM {{outcomes}}
