WITH lines AS (
    SELECT DISTINCT *, regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}') AS stamped
    FROM log_lines
),
failures AS (
    SELECT *, lead(line_no) OVER (PARTITION BY log_file ORDER BY line_no) AS next_no
    FROM lines
    WHERE stamped
    QUALIFY line[24:30] = ' ERROR '
)
SELECT f.log_file, f.line_no, count(t.line) AS trace_lines,
    string_agg(t.line, chr(10) ORDER BY t.line_no) AS trace,
    string_split(arg_max(t.line, t.line_no), ':')[1] AS exception_name
FROM failures f
LEFT JOIN (SELECT * FROM lines WHERE NOT stamped AND line <> '') t
    ON t.log_file = f.log_file AND t.line_no > f.line_no AND coalesce(t.line_no < next_no, true)
GROUP BY ALL
