SELECT
    channelId,
    first(channelTitle ORDER BY log_order) FILTER (channelTitle IS NOT NULL) AS first_name,
    last(channelTitle ORDER BY log_order) FILTER (channelTitle IS NOT NULL) AS current_name,
    count(DISTINCT channelTitle) AS names, count(DISTINCT id) AS videos,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM valid_messages
WHERE channelId IS NOT NULL
GROUP BY channelId
