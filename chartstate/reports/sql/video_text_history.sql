WITH marked AS (
    SELECT *, [title, description] IS DISTINCT FROM lag([title, description]) OVER in_order AS begins
    FROM records
    WHERE id IS NOT NULL AND title IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY observed_at, record_id)
),
numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY id ORDER BY observed_at, record_id))::INT AS version
    FROM marked
)
SELECT
    id, version, title, description, min(observed_at) AS valid_from,
    lead(min(observed_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS records
FROM numbered
GROUP BY id, version, title, description
