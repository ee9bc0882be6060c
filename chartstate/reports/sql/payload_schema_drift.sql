WITH objects AS (
    SELECT
        "timestamp",
        unnest(['', 'snippet.', 'statistics.']) AS prefix,
        unnest([document, document -> '$.snippet', document -> '$.statistics']) AS object
    FROM messages
    WHERE json_type(document) = 'OBJECT'
),
fields AS (
    SELECT "timestamp", prefix || field.key AS path, field.type
    FROM objects, json_each(object) AS field
    WHERE json_type(object) = 'OBJECT'
)
SELECT
    path,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    regexp_full_match(
        path,
        'kind|etag|id|snippet(\.(publishedAt|channelId|title|description|channelTitle))?'
            || '|statistics(\.(view|like|favorite|comment)Count)?'
    ) AS declared,
    count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fields
GROUP BY ALL
