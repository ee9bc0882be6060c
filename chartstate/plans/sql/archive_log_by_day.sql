SELECT
    "partition", "offset", "timestamp"::DATE AS day, "timestamp", id, kind, etag, publishedAt,
    channelId, title, description, channelTitle, viewCount, likeCount, commentCount
FROM valid_messages
