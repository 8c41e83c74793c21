-- The valid requests with the ending of the message id that intake gives them.
SELECT *, '-' || lpad(hex(request_id::HUGEINT + 9223372036854775808), 16, '0') AS id_suffix
FROM {{validated $table}}
WHERE valid
