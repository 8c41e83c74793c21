-- Adds each top-level key's last value as JSON text. keys is null unless text is one JSON object.
-- DuckDB also takes trailing commas and other spellings of NaN, so those are ruled out first.
WITH strict AS (
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{') AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"|true|false|null|-?Infinity|NaN', '_', 'g'),
            ',\s*[\]}]|[-+]_|[a-df-zA-DF-Z]'
        ) THEN text END AS object
    FROM $table
),
members AS (
    SELECT *,
        list_reverse(json_keys(object)) AS keys,
        list_reverse(json_extract(object, '$.*')::VARCHAR[]) AS vals
    FROM strict
)
SELECT *,
    vals[list_position(keys, 'event_id')] AS j_event_id,
    vals[list_position(keys, 'patient_id')] AS j_patient_id,
    vals[list_position(keys, 'modality')] AS j_modality,
    vals[list_position(keys, 'study_date')] AS j_study_date,
    vals[list_position(keys, 'slice_thickness')] AS j_thickness,
    vals[list_position(keys, 'device_id')] AS j_device_id,
    CASE WHEN regexp_full_match(
        j_thickness ->> '$', '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)'
    ) THEN (j_thickness ->> '$')::DOUBLE END AS numeric_thickness,
    CASE
        WHEN keys IS NULL THEN 'undecodable'
        WHEN j_event_id IS NULL OR j_event_id IN ('null', 'false', '""', '[]', '{}')
            OR try_cast(j_event_id AS DOUBLE) = 0 THEN 'generated'
        WHEN j_event_id = 'true' OR j_event_id[1] IN ('[', '{') THEN 'bad'
        ELSE 'given'
    END AS id_kind,
    CASE WHEN id_kind = 'given' THEN j_event_id ->> '$' END AS event_id
FROM members
