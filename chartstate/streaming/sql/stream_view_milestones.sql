WITH milestones AS (
    SELECT (unnest([1, 2, 5]) * 10 ** power)::BIGINT AS milestone FROM range(4, 10) AS powers(power)
)
SELECT
    f.id, milestone, m."timestamp" AS reached_at, m.viewCount,
    (epoch_us(m."timestamp") - epoch_us(f."timestamp")) // 1000000 AS seconds_since_first
FROM (
    SELECT * FROM valid_messages
    WHERE viewCount >= 0
    QUALIFY log_order = min(log_order) OVER (PARTITION BY id)
) f
JOIN milestones ON f.viewCount < milestone
JOIN valid_messages m ON m.id = f.id AND m.viewCount >= milestone
QUALIFY m.log_order = min(m.log_order) OVER (PARTITION BY f.id, milestone)
