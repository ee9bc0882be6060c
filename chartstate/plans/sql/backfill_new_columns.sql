WITH fields AS (
    SELECT
        id,
        payload ->> '$.statistics.favoriteCount' AS favourites,
        payload ->> '$.snippet.categoryId' AS categoryId,
        json_type(payload, '$.snippet.tags') = 'ARRAY' AS has_tags,
        [t ->> '$' FOR t IN json_extract(payload, '$.snippet.tags[*]') IF json_type(t) = 'VARCHAR'] AS tags
    FROM last_messages
)
SELECT
    video_store.*,
    CASE WHEN regexp_full_match(favourites, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN try_cast(
        regexp_extract(favourites, '[+-]') || '0' || regexp_extract(favourites, '^\s*[+-]?(\d*)', 1) AS BIGINT
    ) END AS favoriteCount,
    categoryId,
    CASE WHEN has_tags THEN coalesce(array_to_string(tags, '|'), '') END AS tags
FROM video_store LEFT JOIN fields USING (id)
