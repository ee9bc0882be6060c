WITH offences AS (
    SELECT id, record_id, unnest(string_split(violations, ',')) AS rule
    FROM checked
    WHERE record_id IS NOT NULL AND violations <> ''
    UNION ALL
    SELECT id, record_id, 'duplicate_id' FROM exported
    QUALIFY count(id) OVER (PARTITION BY id) > 1
)
SELECT min(record_id) AS first_record_id, rule, id, count(*) AS offending_rows
FROM offences
GROUP BY rule, id
