WITH cut AS (SELECT time_bucket(INTERVAL 30 MINUTES, max("timestamp")) AS newest FROM log),
candidates AS (
    SELECT *, 0 AS run FROM video_store_large
    UNION ALL BY NAME
    SELECT *, if("timestamp" < (FROM cut), 1, 2) AS run FROM valid_messages
),
upserts AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY log_order DESC) = 1
),
inserted AS (SELECT * FROM upserts QUALIFY run = min(run) OVER (PARTITION BY id)),
latest AS (SELECT * FROM upserts QUALIFY run = max(run) OVER (PARTITION BY id))
SELECT
    id, i.kind, l.etag, i.publishedAt, i.channelId, l.title, l.description, i.channelTitle,
    l.viewCount, l.likeCount, l.commentCount,
    CASE WHEN i.run = 2 THEN 'inserted' WHEN l.run = 2 THEN 'updated' ELSE 'untouched' END AS action
FROM inserted i JOIN latest l USING (id)
