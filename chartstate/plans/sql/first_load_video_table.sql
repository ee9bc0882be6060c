SELECT
    id, kind, etag, publishedAt, channelId, title, description, channelTitle,
    viewCount, likeCount, commentCount
FROM last_messages
