WITH slotted AS (
    SELECT DISTINCT page_id, chart_id, outcome, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS slot
    FROM polls
),
due AS (
    SELECT chart_id, unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
    FROM slotted
    GROUP BY chart_id
),
missed AS (
    SELECT
        chart_id, slot, count(page_id) AS failed_polls,
        slot - INTERVAL 30 MINUTE * row_number() OVER (PARTITION BY chart_id ORDER BY slot) AS gap
    FROM due LEFT JOIN slotted USING (chart_id, slot)
    GROUP BY chart_id, slot
    HAVING count(*) FILTER (outcome = 'good') = 0
)
SELECT
    chart_id, min(slot) AS gap_start, max(slot) + INTERVAL 30 MINUTE AS gap_end, count(*) AS slots,
    sum(failed_polls)::BIGINT AS failed_polls
FROM missed
GROUP BY chart_id, gap
