SELECT unnest(['store', 'archive']) AS consumer, *
FROM (
    SELECT message_id, published_at, octet_length(data) AS data_bytes, count(*) AS copies
    FROM messages GROUP BY ALL
)
