WITH bounds AS (
    SELECT
        "partition",
        min("offset") FILTER ("timestamp" >= TIMESTAMP '2025-04-01 22:00:00') AS first_offset,
        min("offset") FILTER ("timestamp" >= TIMESTAMP '2025-04-04 00:00:00') AS end_offset
    FROM log
    GROUP BY ALL
)
SELECT "partition", "offset", "timestamp", octet_length(value)::INT AS value_bytes
FROM log JOIN bounds USING ("partition")
WHERE "offset" >= first_offset AND (end_offset IS NULL OR "offset" < end_offset)
