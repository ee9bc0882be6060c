WITH counters AS (
    SELECT
        record_id, id, observed_at,
        unnest(['viewCount', 'likeCount', 'commentCount']) AS counter,
        unnest([viewCount, likeCount, commentCount]) AS new_value
    FROM records
    WHERE id IS NOT NULL
)
SELECT
    record_id, counter, id, observed_at, if(new_value IS NULL, 'erased', 'fell') AS change,
    lag(new_value) OVER (PARTITION BY id, counter ORDER BY observed_at, record_id) AS previous_value,
    new_value
FROM counters
QUALIFY previous_value IS NOT NULL AND (new_value IS NULL OR new_value < previous_value)
