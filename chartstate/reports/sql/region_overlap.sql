WITH sets AS (
    SELECT fetched_at::DATE AS day, upper(region) AS code, list(DISTINCT id) AS ids
    FROM entries
    GROUP BY ALL
)
SELECT
    a.day, a.code AS region_a, b.code AS region_b, len(a.ids) AS videos_a, len(b.ids) AS videos_b,
    len(list_intersect(a.ids, b.ids)) AS shared,
    shared / len(list_distinct(a.ids || b.ids)) AS jaccard
FROM sets a JOIN sets b ON a.day = b.day AND a.code < b.code
