WITH seen AS (SELECT DISTINCT id, observed_at::DATE AS seen_on FROM records WHERE id IS NOT NULL)
SELECT
    day,
    count(DISTINCT id) FILTER (seen_on = day) AS videos_day,
    count(DISTINCT id) FILTER (seen_on > day - 7) AS videos_week,
    count(DISTINCT id) AS videos_to_date
FROM (SELECT DISTINCT seen_on AS day FROM seen) JOIN seen ON seen_on <= day
GROUP BY day
