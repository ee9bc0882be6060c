WITH compared AS (
    SELECT
        id, s.id IS NULL AS is_new, s.viewCount AS old_views, m.viewCount AS new_views,
        [
            c FOR c IN [
                ['etag', s.etag, m.etag],
                ['title', s.title, m.title],
                ['description', s.description, m.description],
                ['viewCount', s.viewCount::VARCHAR, m.viewCount::VARCHAR],
                ['likeCount', s.likeCount::VARCHAR, m.likeCount::VARCHAR],
                ['commentCount', s.commentCount::VARCHAR, m.commentCount::VARCHAR]
            ]
            IF s.id IS NOT NULL AND c[2] IS DISTINCT FROM c[3]
        ] AS changes
    FROM last_messages m LEFT JOIN video_store s USING (id)
)
SELECT
    id,
    CASE WHEN is_new THEN 'insert' WHEN len(changes) > 0 THEN 'update' ELSE 'no_change' END AS action,
    coalesce(array_to_string([c[1] FOR c IN changes], ','), '') AS changed_columns,
    coalesce(array_to_string([c[1] FOR c IN changes IF c[3] IS NULL], ','), '') AS erased_columns,
    old_views, new_views
FROM compared
