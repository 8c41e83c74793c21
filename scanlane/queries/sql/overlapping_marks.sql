SELECT later.event_id, later.processed_at, max(earlier.expires_at) AS held_until,
    epoch_us(later.processed_at) - epoch_us(max(earlier.processed_at)) AS since_previous_us
FROM ledger later
JOIN ledger earlier ON earlier.event_id = later.event_id AND earlier.processed_at < later.processed_at
GROUP BY later.event_id, later.processed_at
HAVING later.processed_at < held_until
