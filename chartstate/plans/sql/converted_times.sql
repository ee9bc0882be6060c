SELECT time_text AS text, publishedAt AS converted, count(*) AS occurrences
FROM messages
WHERE time_text IS NOT NULL
GROUP BY time_text, publishedAt
