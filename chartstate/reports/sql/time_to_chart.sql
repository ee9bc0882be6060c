WITH waits AS (
    SELECT
        upper(region) AS code,
        CASE WHEN publishedAt <= fetched_at THEN
            (epoch_us(fetched_at) - epoch_us(publishedAt)) / 3.6e9
        END AS hours
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY code, id ORDER BY fetched_at, page_id) = 1
)
SELECT
    code AS region, count(*) AS videos, count(*) - count(hours) AS "unknown",
    count(*) FILTER (hours <= 24) AS within_day,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM waits
GROUP BY code
