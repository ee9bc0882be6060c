SELECT a.id, b.id AS opponent, count(*) AS duels, count(*) FILTER (a.position < b.position) AS wins
FROM entries a JOIN entries b ON a.page_id = b.page_id AND a.id <> b.id
GROUP BY ALL
