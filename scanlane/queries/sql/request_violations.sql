SELECT request_id, split_part(error, ':', 1) AS field, split_part(error, ':', 2) AS code,
    list_position(errors, error) AS error_no
FROM (SELECT request_id, errors, unnest(errors) AS error FROM {{validated requests}})
