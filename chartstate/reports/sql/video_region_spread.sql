WITH reached AS (
    SELECT
        id, upper(region) AS region, min(fetched_at) AS first_seen, min(position) AS best_position,
        count(DISTINCT chart_id) AS charts
    FROM entries
    GROUP BY 1, 2
)
SELECT
    *, (row_number() OVER journey)::INT AS arrival, first_value(region) OVER journey AS origin,
    (epoch_us(first_seen) - epoch_us(min(first_seen) OVER journey)) // 1000000 AS delay_seconds
FROM reached
WINDOW journey AS (PARTITION BY id ORDER BY first_seen, region)
