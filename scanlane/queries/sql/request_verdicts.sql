SELECT request_id, if(valid, 'accepted', 'rejected') AS status,
    coalesce(array_to_string(errors, ','), '') AS errors
FROM {{validated requests}}
