WITH middles AS (
    SELECT "partition", min("offset") + (max("offset") - min("offset")) // 2 AS middle
    FROM log
    GROUP BY ALL
),
candidates AS (
    SELECT *, 0 AS run FROM video_store
    UNION ALL BY NAME
    SELECT *, if("offset" <= middle, 1, 2) AS run FROM valid_messages JOIN middles USING ("partition")
),
upserts AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id, run ORDER BY log_order DESC) = 1
),
inserted AS (SELECT * FROM upserts QUALIFY run = min(run) OVER (PARTITION BY id)),
latest AS (SELECT * FROM upserts QUALIFY run = max(run) OVER (PARTITION BY id))
SELECT
    id, i.kind, l.etag, i.publishedAt, i.channelId, l.title, l.description, i.channelTitle,
    l.viewCount, l.likeCount, l.commentCount
FROM inserted i JOIN latest l USING (id)
