SELECT
    count(*) > 0 AS has_rows, count(*) AS messages, count(*) FILTER (violations <> '') AS refused,
    (SELECT count(*) FROM last_messages) AS to_upsert
FROM messages
