WITH rates AS (
    SELECT
        id, length(viewCount::VARCHAR)::INT AS size_class,
        CASE WHEN likeCount >= 0 THEN likeCount / viewCount END AS like_rate,
        CASE WHEN commentCount >= 0 THEN commentCount / viewCount END AS comment_rate
    FROM video_store
    WHERE viewCount > 0
)
SELECT
    *,
    CASE WHEN like_rate IS NOT NULL THEN
        cume_dist() OVER (PARTITION BY size_class, like_rate IS NULL ORDER BY like_rate)
    END AS like_percentile,
    CASE WHEN comment_rate IS NOT NULL THEN
        cume_dist() OVER (PARTITION BY size_class, comment_rate IS NULL ORDER BY comment_rate)
    END AS comment_percentile
FROM rates
