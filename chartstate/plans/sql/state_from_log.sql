SELECT
    id, f.kind, l.etag, f.publishedAt, f.channelId, l.title, l.description, f.channelTitle,
    l.viewCount, l.likeCount, l.commentCount
FROM first_messages f JOIN last_messages l USING (id)
