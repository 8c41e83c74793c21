SELECT time_bucket(INTERVAL 1 HOUR, received_at, 'UTC') AS hour_start, count(*) AS requests,
    count(*) FILTER (valid AND modality = 'CT') AS accepted_ct,
    count(*) FILTER (valid AND modality = 'MRI') AS accepted_mri,
    count(*) FILTER (valid AND modality = 'US') AS accepted_us,
    count(*) FILTER (NOT valid) AS rejected
FROM {{validated requests}}
GROUP BY hour_start
