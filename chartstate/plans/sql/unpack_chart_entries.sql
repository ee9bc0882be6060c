SELECT page_id, position, chart_id, region, fetched_at, id, channelId, title, viewCount FROM entries
