SELECT
    "partition", "offset", id, kind, etag,
    coalesce(json_type(payload, '$.snippet') = 'OBJECT', false) AS has_snippet,
    coalesce(json_type(payload, '$.statistics') = 'OBJECT', false) AS has_statistics
FROM messages
