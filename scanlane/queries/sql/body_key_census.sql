WITH members AS (
    SELECT received_at, key_name, vals[list_position(keys, key_name)] AS value
    FROM (SELECT *, unnest(list_distinct(keys)) AS key_name FROM {{validated requests}})
)
SELECT key_name,
    CASE value[1] WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
        WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
    END AS json_type,
    count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen,
    key_name IN ('patient_id', 'modality', 'study_date', 'slice_thickness', 'device_id') AS declared
FROM members
GROUP BY ALL
