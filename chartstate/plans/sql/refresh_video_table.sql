SELECT * FROM video_store ANTI JOIN last_messages USING (id)
UNION ALL
SELECT
    id, s.kind, m.etag, s.publishedAt, s.channelId, m.title, m.description, s.channelTitle,
    m.viewCount, m.likeCount, m.commentCount
FROM video_store s JOIN last_messages m USING (id)
UNION ALL
SELECT
    id, kind, etag, publishedAt, channelId, title, description, channelTitle,
    viewCount, likeCount, commentCount
FROM last_messages ANTI JOIN video_store USING (id)
