SELECT
    region, fetched_at::DATE AS day, count(*) AS polls,
    count(*) FILTER (outcome = 'transport_error') AS transport_errors,
    count(*) FILTER (outcome = 'http_error') AS http_errors,
    count(*) FILTER (outcome = 'bad_body') AS bad_bodies,
    count(*) FILTER (outcome = 'empty') AS empty_pages,
    count(*) FILTER (outcome = 'good') AS good_pages,
    sum(len(items))::BIGINT AS items_listed,
    sum(least(len(items), 10))::BIGINT AS items_within_limit
FROM (SELECT DISTINCT * FROM polls)
GROUP BY ALL
