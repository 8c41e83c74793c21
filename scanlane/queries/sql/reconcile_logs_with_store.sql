WITH lines AS (
    SELECT (ts AT TIME ZONE 'UTC')::DATE AS day,
        regexp_extract(message, '(?s)event_id=(.*?) patient_id=', 1) AS event_id
    FROM {{log_heads}}
    WHERE level = 'INFO' AND regexp_matches(message, '(?s)^processing_event event_id=.* patient_id=')
)
SELECT event_id, count(*) FILTER (in_log) AS logged, count(*) FILTER (NOT in_log) AS stored
FROM (
    SELECT event_id, true AS in_log FROM lines
    UNION ALL
    SELECT event_id, false FROM {{records}}
    WHERE processed_day BETWEEN (SELECT min(day) FROM lines) AND (SELECT max(day) FROM lines)
)
GROUP BY event_id
HAVING logged <> stored
