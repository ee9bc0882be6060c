WITH ends AS (
    SELECT
        *,
        log_order = min(log_order) OVER (PARTITION BY id) AS is_first,
        log_order = max(log_order) OVER (PARTITION BY id) AS is_last
    FROM valid_messages
)
SELECT
    "partition", "offset", "timestamp", id,
    CASE WHEN is_first AND is_last THEN 'only' WHEN is_first THEN 'first' ELSE 'last' END AS role,
    octet_length(value)::INT AS value_bytes
FROM ends
WHERE is_first OR is_last
