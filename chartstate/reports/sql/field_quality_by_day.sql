WITH fields AS (
    SELECT
        "timestamp"::DATE AS day,
        unnest(['publishedAt', 'viewCount', 'likeCount', 'commentCount']) AS field,
        unnest([time_text] || counter_texts) AS source,
        unnest([epoch_us(publishedAt)] || counters) AS result
    FROM valid_messages
)
SELECT
    day, field, count(*) AS messages,
    count(*) FILTER (source IS NULL) AS missing,
    count(*) FILTER (source IS NOT NULL AND result IS NULL) AS unreadable,
    count(result) AS converted
FROM fields
GROUP BY ALL
