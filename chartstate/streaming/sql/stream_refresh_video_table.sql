WITH origins AS (
    SELECT id, kind, publishedAt, channelId, channelTitle FROM video_store
    UNION ALL
    SELECT id, kind, publishedAt, channelId, channelTitle
    FROM first_messages ANTI JOIN video_store USING (id)
)
SELECT * FROM video_store ANTI JOIN last_messages USING (id)
UNION ALL
SELECT
    id, o.kind, m.etag, o.publishedAt, o.channelId, m.title, m.description, o.channelTitle,
    m.viewCount, m.likeCount, m.commentCount
FROM origins o JOIN last_messages m USING (id)
