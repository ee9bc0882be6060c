WITH uses AS (
    SELECT DISTINCT id, lower(trim(element ->> '$', ' ')) AS tag
    FROM (SELECT id, unnest(json_extract(payload, '$.snippet.tags[*]')) AS element FROM last_messages)
    WHERE json_type(element) = 'VARCHAR' AND tag <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS carriers FROM uses)
SELECT
    a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos, a.carriers AS videos_a, b.carriers AS videos_b,
    count(*) * (SELECT count(DISTINCT id) FROM uses) / (a.carriers * b.carriers) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.carriers, b.carriers
HAVING count(*) >= 2
