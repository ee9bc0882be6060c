SELECT
    "partition", "offset", id, kind, etag, time_text AS publishedAt, channelId, title, description,
    channelTitle, counter_texts[1] AS viewCount, counter_texts[2] AS likeCount,
    counter_texts[3] AS commentCount, payload ->> '$.statistics.favoriteCount' AS favoriteCount
FROM messages
