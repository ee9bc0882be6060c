WITH kept AS (
    SELECT * FROM readings
    QUALIFY observed_at
        = max(observed_at) OVER (PARTITION BY id, time_bucket(INTERVAL 30 MINUTE, observed_at))
),
paces AS (
    SELECT
        id, observed_at, viewCount - lag(viewCount) OVER in_order AS view_change,
        view_change / ((epoch_us(observed_at) - epoch_us(lag(observed_at) OVER in_order)) / 3.6e9)
            AS views_per_hour
    FROM kept
    WINDOW in_order AS (PARTITION BY id ORDER BY observed_at)
    QUALIFY view_change IS NOT NULL
)
SELECT
    *,
    CASE WHEN count(*) OVER recent = 5 THEN median(views_per_hour) OVER recent END AS usual_per_hour,
    coalesce(usual_per_hour > 0 AND views_per_hour > 5 * usual_per_hour, false) AS spike
FROM paces
WINDOW recent AS (PARTITION BY id ORDER BY observed_at ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
