SELECT
    time_bucket(INTERVAL 30 MINUTE, "timestamp") AS window_start, count(*) AS messages,
    count(*) FILTER (violations <> '') AS invalid,
    count(DISTINCT left(id, 255)) FILTER (violations = '') AS videos,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM messages
GROUP BY 1
