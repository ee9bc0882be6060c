SELECT
    "partition", "offset", "timestamp", octet_length(value)::INT AS value_bytes,
    if(corrupt, 'corrupt', violations) AS violations
FROM messages
WHERE violations <> ''
