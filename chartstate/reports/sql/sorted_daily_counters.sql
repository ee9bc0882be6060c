WITH counts AS (
    SELECT
        "timestamp"::DATE AS day,
        unnest(['viewCount', 'likeCount', 'commentCount']) AS counter, unnest(counters) AS amount
    FROM valid_messages
)
SELECT day, counter, list(amount ORDER BY amount) AS amounts FROM counts WHERE amount >= 0 GROUP BY ALL
