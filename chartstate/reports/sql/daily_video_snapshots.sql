WITH days AS (
    SELECT unnest(generate_series(min(observed_at)::DATE, max(observed_at), INTERVAL 1 DAY))::DATE AS day
    FROM records
)
SELECT
    day, id, etag, title, viewCount, likeCount, commentCount, observed_at AS last_seen,
    observed_at::DATE = day AS seen_that_day
FROM days JOIN records ON observed_at::DATE <= day
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY observed_at DESC, record_id DESC) = 1
