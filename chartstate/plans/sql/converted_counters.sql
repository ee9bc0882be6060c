SELECT text, converted, count(*) AS occurrences
FROM (SELECT unnest(counter_texts) AS text, unnest(counters) AS converted FROM messages)
WHERE text IS NOT NULL
GROUP BY ALL
