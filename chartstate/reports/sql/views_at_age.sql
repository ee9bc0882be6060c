WITH marks AS (
    SELECT id, arg_min(publishedAt, observed_at) AS published, unnest([6, 24, 72]) AS age_hours
    FROM readings
    WHERE publishedAt IS NOT NULL
    GROUP BY id
)
SELECT m.id, age_hours, observed_at, viewCount, likeCount
FROM marks m
LEFT JOIN readings r ON r.id = m.id
    AND observed_at BETWEEN published + to_hours(age_hours - 6) AND published + to_hours(age_hours)
QUALIFY row_number() OVER (PARTITION BY m.id, age_hours ORDER BY observed_at DESC) = 1
