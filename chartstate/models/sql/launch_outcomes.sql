WITH started AS (
    SELECT
        *, min(observed_at) OVER (PARTITION BY id) AS started_at,
        (SELECT max(observed_at) FROM records) AS latest
    FROM readings
)
SELECT
    id,
    started_at > latest - INTERVAL 7 DAY AS is_test,
    started_at <= latest - INTERVAL 48 HOUR AS watched,
    arg_min(viewCount, observed_at) AS start_views,
    arg_min(viewCount, observed_at) FILTER (observed_at >= started_at + INTERVAL 24 HOUR)
        AS actual_views,
    count(DISTINCT time_bucket(INTERVAL 30 MINUTE, observed_at)) >= 12 AS lasting
FROM started
WHERE observed_at <= started_at + INTERVAL 48 HOUR
GROUP BY id, started_at, latest
