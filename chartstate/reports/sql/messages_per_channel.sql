SELECT channelId, count(*) AS messages FROM valid_messages WHERE channelId IS NOT NULL GROUP BY ALL
