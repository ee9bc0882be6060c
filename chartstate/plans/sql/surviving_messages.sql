SELECT
    "timestamp", "partition", "offset", id, kind, etag, publishedAt, channelId, title, description,
    channelTitle, viewCount, likeCount, commentCount, count(*) OVER (PARTITION BY id) AS messages
FROM messages
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC
) = 1
