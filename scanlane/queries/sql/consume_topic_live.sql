SELECT event_id, count(*) AS deliveries,
    least(count(*) FILTER (complete AND id_kind <> 'bad'), if(event_id IS NULL, count(*), 1))
        AS processed
FROM {{decoded messages}}
GROUP BY event_id
