SELECT page_id, position, region, fetched_at, id, etag
FROM entries e
WHERE position <= 10 AND NOT EXISTS (
    SELECT 1 FROM valid_messages m
    WHERE m.id = e.id AND m.etag IS NOT DISTINCT FROM e.etag
        AND m."timestamp" BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 30 MINUTE
)
