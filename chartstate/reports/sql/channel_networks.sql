WITH RECURSIVE nodes AS (
    SELECT channelId, count(*) AS videos FROM video_store WHERE channelId IS NOT NULL GROUP BY ALL
),
mentions AS (
    SELECT
        channelId AS source,
        unnest(regexp_extract_all(description, 'https://video\.example/channel/([A-Za-z0-9_-]+)', 1))
            AS target
    FROM video_store
    WHERE channelId IS NOT NULL
),
links AS (
    SELECT DISTINCT unnest([source, target]) AS a, unnest([target, source]) AS b
    FROM mentions
    WHERE target IN (SELECT channelId FROM nodes)
),
reachable AS (
    SELECT channelId, channelId AS other FROM nodes
    UNION
    SELECT b, other FROM reachable JOIN links ON a = channelId WHERE other < b
),
labelled AS (SELECT channelId, min(other) AS network FROM reachable GROUP BY ALL)
SELECT
    channelId, network, count(*) OVER (PARTITION BY network) AS network_channels,
    (sum(videos) OVER (PARTITION BY network))::BIGINT AS network_videos
FROM labelled JOIN nodes USING (channelId)
