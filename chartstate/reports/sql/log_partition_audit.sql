WITH steps AS (
    SELECT
        "partition", "offset",
        "offset" - lag("offset") OVER in_order - 1 AS skipped,
        epoch_us(max("timestamp") OVER in_order) - epoch_us("timestamp") AS late_by,
        value IS NOT NULL
            AND "offset" > min("offset") OVER (PARTITION BY "partition", "timestamp", value) AS again
    FROM log
    WINDOW in_order AS (PARTITION BY "partition" ORDER BY "offset")
)
SELECT
    "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS holes,
    count(*) FILTER (late_by > 0) AS late_messages, max(late_by) AS max_late_micros,
    count(*) FILTER (again) AS resent
FROM steps
GROUP BY "partition"
