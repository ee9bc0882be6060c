WITH runs AS (
    SELECT
        p.chart_id, id, p.fetched_at, position, page_number,
        page_number - row_number() OVER (PARTITION BY p.chart_id, id ORDER BY page_number) AS run
    FROM entries JOIN good_pages p USING (page_id)
),
lengths AS (SELECT chart_id, count(*) AS last_page FROM good_pages GROUP BY ALL)
SELECT
    chart_id, id, (row_number() OVER (PARTITION BY chart_id, id ORDER BY run))::INT AS stay,
    min(fetched_at) AS entered_at, max(fetched_at) AS last_seen_at, count(*) AS pages,
    min(position) AS best_position, bool_or(page_number = last_page) AS ongoing
FROM runs JOIN lengths USING (chart_id)
GROUP BY chart_id, id, run
