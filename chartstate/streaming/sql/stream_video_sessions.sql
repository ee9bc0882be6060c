WITH marked AS (
    SELECT
        *,
        "timestamp" > lag("timestamp") OVER (PARTITION BY id ORDER BY log_order) + INTERVAL 45 MINUTE
            AS opens
    FROM valid_messages
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY log_order) AS number FROM marked
)
SELECT
    id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS messages,
    min(viewCount) AS min_views, max(viewCount) AS max_views
FROM numbered
GROUP BY id, number
