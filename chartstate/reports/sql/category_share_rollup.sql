WITH scoped AS (
    SELECT
        unnest(['region_day', 'region', 'all']) AS level,
        unnest([upper(region), upper(region), NULL]) AS region,
        unnest([fetched_at::DATE, NULL, NULL]) AS day,
        coalesce(category_name, 'unknown') AS category, id, position
    FROM entries LEFT JOIN video_categories ON category_id = (payload ->> '$.snippet.categoryId')
)
SELECT
    level, region, day, category, count(*) AS entries, count(DISTINCT id) AS videos,
    count(*) FILTER (position = 1) AS top_entries,
    count(*) / sum(count(*)) OVER (PARTITION BY level, region, day) AS entry_share
FROM scoped
GROUP BY level, region, day, category
