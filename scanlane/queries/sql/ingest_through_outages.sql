WITH batches AS (
    SELECT request_id, dense_rank() OVER (ORDER BY date_trunc('week', received_at AT TIME ZONE 'UTC')) AS batch_no
    FROM requests
), answers AS (
    SELECT run_no, request_id, id_suffix, run_no = 2 OR batch_no % 2 = 1 AS published
    FROM batches JOIN {{published requests}} USING (request_id), (VALUES (1), (2)) AS runs(run_no)
)
SELECT run_no, request_id, if(published, 'published', 'error') AS status,
    if(published, 'intake' || id_suffix, NULL) AS message_id,
    if(published, NULL, 'failed to publish event') AS message, published::BIGINT AS copies
FROM answers
