SELECT
    fetched_at AS "timestamp", NULL::VARCHAR AS key, text AS value,
    text ->> '$.id' AS id, text ->> '$.etag' AS etag
FROM items
WHERE region = 'FR' AND position <= 10
