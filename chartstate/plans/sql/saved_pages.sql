SELECT
    page_id, chart_id, region, make_timestamp(epoch_us(fetched_at)) AS fetched_at, status,
    strlen(body)::INT AS body_bytes
FROM chart_pages
