WITH windowed AS (
    SELECT
        time_bucket(INTERVAL 30 MINUTE, "timestamp") - to_minutes(unnest([0, 30, 60, 90]))
            AS window_start,
        id, viewCount, log_order
    FROM valid_messages
    WHERE viewCount >= 0
),
gains AS (
    SELECT
        window_start, id, arg_max(viewCount, log_order) - arg_min(viewCount, log_order) AS gain,
        arg_max(viewCount, log_order) AS end_views
    FROM windowed
    GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, id))::INT AS place,
    id, gain, end_views
FROM gains
WHERE gain > 0
QUALIFY place <= 10
