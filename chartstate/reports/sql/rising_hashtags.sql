WITH day_ends AS (
    SELECT id, observed_at::DATE AS day, title, description
    FROM records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY observed_at DESC, record_id DESC) = 1
),
uses AS (
    SELECT id, day, lower(unnest(regexp_extract_all(text, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag
    FROM (SELECT id, day, unnest([title, description]) AS text FROM day_ends)
),
counts AS (SELECT day, hashtag, count(DISTINCT id) AS videos FROM uses GROUP BY ALL),
rises AS (
    SELECT c.*, coalesce(y.videos, 0) AS videos_before, c.videos - videos_before AS rise
    FROM counts c LEFT JOIN counts y ON y.hashtag = c.hashtag AND y.day = c.day - 1
)
SELECT
    day,
    (row_number() OVER (PARTITION BY day ORDER BY rise DESC, videos DESC, hashtag))::INT AS place,
    hashtag, videos, videos_before, rise
FROM rises
WHERE rise > 0
QUALIFY place <= 20
