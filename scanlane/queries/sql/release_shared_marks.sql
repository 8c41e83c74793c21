WITH passes AS (
    SELECT pass_no, (SELECT max(processed_at) FROM ledger) - to_hours(lag_hours) AS released_through
    FROM (VALUES (1, 336), (2, 0)) AS lags(pass_no, lag_hours)
)
SELECT DISTINCT pass_no, event_id, processed_at, expires_at, released_through
FROM ledger JOIN passes ON expires_at > released_through
