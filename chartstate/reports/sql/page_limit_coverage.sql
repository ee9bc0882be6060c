WITH limits AS (SELECT DISTINCT region, position AS page_limit FROM entries),
totals AS (SELECT region, count(DISTINCT id) AS all_videos FROM entries GROUP BY ALL)
SELECT
    region, page_limit, count(*) AS entries, count(DISTINCT id) AS videos,
    count(DISTINCT id) / any_value(all_videos) AS video_share
FROM limits JOIN totals USING (region) JOIN entries USING (region)
WHERE position <= page_limit
GROUP BY region, page_limit
