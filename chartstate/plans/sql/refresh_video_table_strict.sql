WITH survivors AS (
    SELECT violations FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY CASE WHEN violations LIKE '%long_id%' THEN id ELSE left(id, 255) END
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC
    ) = 1
),
attempts AS (
    SELECT
        1 AS attempt, (SELECT count(*) FROM messages) AS messages, count(*) AS survivors,
        count(*) FILTER (violations <> '') AS violations
    FROM survivors
    UNION ALL
    SELECT 2, count(*), count(DISTINCT id), 0 FROM valid_messages
),
changes AS (
    SELECT id, etag, title, description, viewCount, likeCount, commentCount FROM last_messages
    EXCEPT
    SELECT id, etag, title, description, viewCount, likeCount, commentCount FROM video_store
)
SELECT
    attempt,
    CASE WHEN messages = 0 THEN 'empty' WHEN violations > 0 THEN 'failed' ELSE 'loaded' END AS outcome,
    messages, survivors, violations,
    (SELECT count(*) FROM video_store)
        + if(violations > 0, 0, (SELECT count(*) FROM changes ANTI JOIN video_store USING (id)))
        AS table_rows,
    if(violations > 0, 0, (SELECT count(*) FROM changes)) AS rows_changed
FROM attempts
