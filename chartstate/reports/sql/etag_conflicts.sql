-- Values are wrapped in lists so that null counts as a value of its own.
SELECT
    id, etag,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [kind]) > 1 THEN 'kind' END,
        CASE WHEN count(DISTINCT [publishedAt]) > 1 THEN 'publishedAt' END,
        CASE WHEN count(DISTINCT [channelId]) > 1 THEN 'channelId' END,
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [description]) > 1 THEN 'description' END,
        CASE WHEN count(DISTINCT [channelTitle]) > 1 THEN 'channelTitle' END,
        CASE WHEN count(DISTINCT [viewCount]) > 1 THEN 'viewCount' END,
        CASE WHEN count(DISTINCT [likeCount]) > 1 THEN 'likeCount' END,
        CASE WHEN count(DISTINCT [commentCount]) > 1 THEN 'commentCount' END
    ) AS varying_columns,
    count(*) AS messages, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM valid_messages
WHERE etag IS NOT NULL
GROUP BY id, etag
HAVING varying_columns <> ''
