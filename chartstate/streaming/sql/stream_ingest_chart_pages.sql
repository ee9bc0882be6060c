SELECT fetched_at AS "timestamp", text AS value, text ->> '$.id' AS id, text ->> '$.etag' AS etag
FROM items
WHERE position <= 10
