WITH published AS (
    SELECT *, timezone('Europe/Paris', timezone('UTC', publishedAt)) AS local_time
    FROM video_store
    WHERE publishedAt IS NOT NULL
)
SELECT
    isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour, count(*) AS videos,
    count(DISTINCT channelId) AS channels,
    median(viewCount::DOUBLE) FILTER (viewCount >= 0) AS median_views,
    count(*) / (SELECT count(*) FROM published) AS video_share
FROM published
GROUP BY 1, 2
