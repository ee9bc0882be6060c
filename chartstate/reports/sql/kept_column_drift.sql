SELECT * FROM (
    SELECT
        id,
        unnest(['kind', 'publishedAt', 'channelId', 'channelTitle']) AS column_name,
        unnest([s.kind, strftime(s.publishedAt, '%Y-%m-%d %H:%M:%S.%f'), s.channelId, s.channelTitle])
            AS stored_value,
        unnest([m.kind, strftime(m.publishedAt, '%Y-%m-%d %H:%M:%S.%f'), m.channelId, m.channelTitle])
            AS current_value
    FROM video_store s JOIN last_messages m USING (id)
)
WHERE stored_value IS DISTINCT FROM current_value
