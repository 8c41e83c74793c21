WITH committed AS MATERIALIZED (
    SELECT published_at, octet_length(data) AS size,
        dense_rank() OVER (ORDER BY (published_at AT TIME ZONE 'UTC')::DATE) AS commit_no
    FROM messages
), polls AS (
    SELECT subscription, turn, commit_no AS to_offset,
        lag(commit_no, 1, 0) OVER (PARTITION BY subscription ORDER BY commit_no) AS from_offset
    FROM (SELECT DISTINCT commit_no FROM committed),
        (VALUES ('store', 5, 1), ('archive', 12, 2)) AS paces(subscription, pace, turn)
    WHERE commit_no % pace = 0 OR commit_no = (SELECT max(commit_no) FROM committed)
), trims AS (
    SELECT *, least(max(if(turn = 1, to_offset, 0)) OVER so_far, max(if(turn = 2, to_offset, 0)) OVER so_far) AS gone
    FROM polls
    WINDOW so_far AS (ORDER BY to_offset, turn)
)
SELECT subscription, from_offset, to_offset, count(*) AS received, sum(size)::BIGINT AS data_bytes,
    min(published_at) AS first_published_at, max(published_at) AS last_published_at,
    (SELECT count(*) FROM committed WHERE commit_no > gone AND commit_no <= to_offset) AS retained
FROM trims JOIN committed ON commit_no > from_offset AND commit_no <= to_offset
GROUP BY subscription, from_offset, to_offset, gone
