WITH days AS (
    SELECT
        id, observed_at::DATE AS day, arg_min(viewCount, observed_at) AS first_views,
        arg_max(viewCount, observed_at) AS end_views, count(*) AS readings
    FROM readings
    GROUP BY ALL
),
gains AS (
    SELECT
        d.day, d.id, coalesce(y.end_views, d.first_views) AS start_views, d.end_views,
        d.end_views - start_views AS gain, d.readings
    FROM days d LEFT JOIN days y ON y.id = d.id AND y.day = d.day - 1
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, id))::INT AS place, * EXCLUDE (day)
FROM gains
QUALIFY place <= 10
