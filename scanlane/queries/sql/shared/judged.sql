-- Adds outcome and ack to distinct decoded deliveries that have ttl_seconds and seen.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *,
        row_number() OVER (ORDER BY delivered_at, message_id, attempt, ttl_seconds) AS turn,
        delivered_at + to_seconds(ttl_seconds) AS free_at
    FROM $table
),
claims AS (
    SELECT ttl_seconds, event_id, delivered_at, free_at, min(turn) AS turn
    FROM turns
    WHERE event_id IS NOT NULL AND complete AND NOT seen
    GROUP BY ALL
),
successors AS MATERIALIZED (
    SELECT a.turn, b.turn AS next_turn
    FROM claims a
    ASOF JOIN claims b
        ON a.ttl_seconds = b.ttl_seconds AND a.event_id = b.event_id AND a.free_at <= b.delivered_at
),
chain AS (
    SELECT min(turn) AS turn FROM claims GROUP BY ttl_seconds, event_id
    UNION ALL
    SELECT next_turn FROM chain JOIN successors USING (turn)
),
winners AS (SELECT * FROM turns SEMI JOIN chain USING (turn))
SELECT d.*, w.turn AS winner_turn,
    CASE
        WHEN d.id_kind = 'undecodable' THEN 'undecodable'
        WHEN d.id_kind = 'bad' THEN 'bad_id'
        WHEN d.seen OR (w.turn < d.turn AND d.delivered_at < w.free_at) THEN 'duplicate'
        WHEN NOT d.complete THEN 'missing_field'
        ELSE 'processed'
    END AS outcome,
    outcome IN ('processed', 'duplicate') AS ack
FROM turns d
ASOF LEFT JOIN winners w
    ON d.ttl_seconds = w.ttl_seconds AND d.event_id = w.event_id AND d.turn >= w.turn
