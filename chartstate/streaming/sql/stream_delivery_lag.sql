SELECT
    e.page_id, e.position, e.region, e.id, min(m."timestamp") AS delivered_at,
    min(epoch_us(m."timestamp") - epoch_us(e.fetched_at)) AS lag_micros
FROM entries e
JOIN valid_messages m ON m.id = e.id AND m.etag IS NOT DISTINCT FROM e.etag
    AND m."timestamp" BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 30 MINUTE
WHERE e.position <= 10
GROUP BY ALL
