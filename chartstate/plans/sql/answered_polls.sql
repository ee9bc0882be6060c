SELECT page_id, chart_id, region, fetched_at, outcome FROM polls WHERE outcome IN ('good', 'empty')
