WITH observations AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY seen, source, record_id, log_order) AS number,
        count(*) OVER (PARTITION BY id) AS total
    FROM (
        SELECT *, observed_at AS seen, 0 AS source FROM valid_records
        UNION ALL BY NAME
        SELECT *, "timestamp" AS seen, 1 AS source FROM valid_messages
    )
),
compared AS (
    SELECT
        id,
        concat_ws(
            ',',
            CASE WHEN s.kind IS DISTINCT FROM f.kind THEN 'kind' END,
            CASE WHEN s.etag IS DISTINCT FROM l.etag THEN 'etag' END,
            CASE WHEN s.publishedAt IS DISTINCT FROM f.publishedAt THEN 'publishedAt' END,
            CASE WHEN s.channelId IS DISTINCT FROM f.channelId THEN 'channelId' END,
            CASE WHEN s.title IS DISTINCT FROM l.title THEN 'title' END,
            CASE WHEN s.description IS DISTINCT FROM l.description THEN 'description' END,
            CASE WHEN s.channelTitle IS DISTINCT FROM f.channelTitle THEN 'channelTitle' END,
            CASE WHEN s.viewCount IS DISTINCT FROM l.viewCount THEN 'viewCount' END,
            CASE WHEN s.likeCount IS DISTINCT FROM l.likeCount THEN 'likeCount' END,
            CASE WHEN s.commentCount IS DISTINCT FROM l.commentCount THEN 'commentCount' END
        ) AS differing_columns
    FROM video_store s
    JOIN (SELECT * FROM observations WHERE number = 1) f USING (id)
    JOIN (SELECT * FROM observations WHERE number = total) l USING (id)
)
SELECT id, 'differs' AS finding, differing_columns FROM compared WHERE differing_columns <> ''
UNION ALL
SELECT DISTINCT id, 'missing', '' FROM observations ANTI JOIN video_store USING (id)
UNION ALL
SELECT id, 'unexpected', '' FROM video_store ANTI JOIN observations USING (id)
