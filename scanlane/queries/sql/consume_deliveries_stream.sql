SELECT message_id, attempt, event_id, outcome, ack FROM {{outcomes}}
