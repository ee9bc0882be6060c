SELECT
    id, "timestamp" AS first_seen, title, channelId, viewCount,
    EXISTS (SELECT 1 FROM video_store s WHERE s.channelId = m.channelId) AS known_channel
FROM first_messages m ANTI JOIN video_store USING (id)
