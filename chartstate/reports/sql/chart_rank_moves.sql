WITH placed AS (
    SELECT p.chart_id, page_number, id, position FROM entries JOIN good_pages p USING (page_id)
),
earlier AS (
    SELECT chart_id, page_number + 1 AS page_number, id, position AS previous_position FROM placed
)
SELECT
    page_id, id, chart_id, fetched_at, position, previous_position,
    CASE
        WHEN previous_position IS NULL THEN 'entered'
        WHEN position IS NULL THEN 'left'
        WHEN position < previous_position THEN 'up'
        WHEN position > previous_position THEN 'down'
        ELSE 'same'
    END AS move
FROM placed FULL JOIN earlier USING (chart_id, page_number, id)
JOIN good_pages USING (chart_id, page_number)
WHERE page_number > 1
