WITH published AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at, page_id, position) AS place
    FROM valid_items
    WHERE region = 'FR' AND position <= 10
),
candidates AS (
    SELECT *, 0 AS run, 0 AS place FROM video_store
    UNION ALL BY NAME
    SELECT *, if(fetched_at < TIMESTAMP '2025-04-02', 1, 2) AS run FROM published
),
inserted AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run, place DESC) = 1
),
latest AS (SELECT * FROM candidates QUALIFY place = max(place) OVER (PARTITION BY id))
SELECT
    id, i.kind, l.etag, i.publishedAt, i.channelId, l.title, l.description, i.channelTitle,
    l.viewCount, l.likeCount, l.commentCount
FROM inserted i JOIN latest l USING (id)
