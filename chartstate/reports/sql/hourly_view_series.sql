WITH hours AS (
    SELECT
        id,
        unnest(generate_series(date_trunc('hour', min(observed_at)), max(observed_at), INTERVAL 1 HOUR))
            AS hour
    FROM readings
    GROUP BY id
),
enclosed AS (
    SELECT
        h.id, h.hour, b.viewCount AS views_before, a.viewCount AS views_after,
        epoch_us(h.hour) - epoch_us(b.observed_at) AS elapsed,
        epoch_us(a.observed_at) - epoch_us(b.observed_at) AS gap
    FROM hours h
    ASOF JOIN readings b ON b.id = h.id AND h.hour >= b.observed_at
    ASOF JOIN readings a ON a.id = h.id AND h.hour <= a.observed_at
)
SELECT
    id, hour, views_before + if(gap = 0, 0, (views_after - views_before) * (elapsed / gap)) AS views,
    gap / 1e6 AS gap_seconds
FROM enclosed
