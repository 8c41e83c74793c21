-- The distinct log lines that start with a real time and a level, with the message after them.
SELECT *,
    try_strptime(line[1:23], '%Y-%m-%d %H:%M:%S,%g') AT TIME ZONE 'UTC' AS ts,
    split_part(line, ' ', 3) AS level,
    line[26 + length(level):] AS message
FROM (SELECT DISTINCT * FROM log_lines)
WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} (INFO|WARNING|ERROR) ')
    AND line >= '0001' AND ts IS NOT NULL
