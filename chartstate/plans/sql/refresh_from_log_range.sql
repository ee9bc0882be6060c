WITH bounds AS (
    SELECT
        "partition",
        min("offset") FILTER ("timestamp" >= TIMESTAMP '2025-04-01 22:00:00') AS first_offset,
        min("offset") FILTER ("timestamp" >= TIMESTAMP '2025-04-04 00:00:00') AS end_offset
    FROM log
    GROUP BY ALL
),
stretch AS (
    SELECT id FROM valid_messages JOIN bounds USING ("partition")
    WHERE "offset" >= first_offset AND (end_offset IS NULL OR "offset" < end_offset)
),
replayed AS (SELECT * FROM last_messages SEMI JOIN stretch USING (id))
SELECT * FROM video_store ANTI JOIN replayed USING (id)
UNION ALL
SELECT
    id, s.kind, m.etag, s.publishedAt, s.channelId, m.title, m.description, s.channelTitle,
    m.viewCount, m.likeCount, m.commentCount
FROM video_store s JOIN replayed m USING (id)
UNION ALL
SELECT
    id, kind, etag, publishedAt, channelId, title, description, channelTitle,
    viewCount, likeCount, commentCount
FROM replayed ANTI JOIN video_store USING (id)
