WITH channels AS (
    SELECT
        channelId,
        first(channelTitle ORDER BY greatest(viewCount, 0) DESC, id) AS channelTitle,
        count(*) AS videos,
        sum(greatest(viewCount, 0))::BIGINT AS views,
        sum(greatest(likeCount, 0))::BIGINT AS likes,
        sum(greatest(commentCount, 0))::BIGINT AS comments,
        first(id ORDER BY greatest(viewCount, 0) DESC, id) AS top_video
    FROM video_store
    WHERE channelId IS NOT NULL
    GROUP BY channelId
)
SELECT
    *, rank() OVER (ORDER BY views DESC) AS view_rank,
    views / nullif(sum(views) OVER (), 0) AS view_share
FROM channels
