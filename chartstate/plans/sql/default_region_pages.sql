SELECT page_id, chart_id, region, fetched_at FROM polls WHERE region = 'FR'
