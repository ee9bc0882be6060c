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
)
SELECT
    id, f.kind, l.etag, f.publishedAt, f.channelId, l.title, l.description, f.channelTitle,
    l.viewCount, l.likeCount, l.commentCount,
    f.seen AS first_seen, l.seen AS last_seen, f.total AS observations
FROM (SELECT * FROM observations WHERE number = 1) f
JOIN (SELECT * FROM observations WHERE number = total) l USING (id)
