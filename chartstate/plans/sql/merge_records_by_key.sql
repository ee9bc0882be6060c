SELECT *, 'untouched' AS action FROM video_store ANTI JOIN last_records USING (id)
UNION ALL
SELECT
    id, s.kind, r.etag, s.publishedAt, s.channelId, r.title, r.description, s.channelTitle,
    r.viewCount, r.likeCount, r.commentCount, 'updated'
FROM video_store s JOIN last_records r USING (id)
UNION ALL
SELECT
    id, kind, etag, publishedAt, channelId, title, description, channelTitle,
    viewCount, likeCount, commentCount, 'inserted'
FROM last_records ANTI JOIN video_store USING (id)
