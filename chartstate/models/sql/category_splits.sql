SELECT
    id,
    CASE
        WHEN category_id IS NULL THEN 'unlabelled'
        WHEN unicode(id) % 4 = 0 THEN 'test'
        ELSE 'train'
    END AS split,
    category_id
FROM (SELECT id, payload ->> '$.snippet.categoryId' AS category_id FROM last_messages)
