WITH times AS (SELECT delivered_at AS t FROM deliveries),
marks AS (SELECT id_kind, delivered_at, free_at FROM {{outcomes}} WHERE outcome = 'processed')
SELECT at_time, count(*) FILTER (id_kind = 'given') AS sender_marks,
    count(*) FILTER (id_kind = 'generated') AS generated_marks
FROM {{hours times}} LEFT JOIN marks ON delivered_at <= at_time AND at_time < free_at
GROUP BY at_time
