-- The terms that the other statements build on: messages, pages, entries, records and readings.
WITH log AS (
    SELECT
        "partition", "offset", make_timestamp(epoch_us("timestamp")) AS "timestamp", value,
        -- decode marks bad bytes with '?', so real question marks become JSON escapes first.
        coalesce(
            try(decode(value)),
            replace(decode(replace(value::VARCHAR, '?', '\x5Cu003F')::BLOB, 'replace'), '?', chr(65533))
        ) AS text
    FROM video_log
),
polls AS (
    SELECT
        page_id, chart_id, region, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        try_cast(body AS JSON) AS document,
        CASE
            WHEN status IS NULL THEN 'transport_error'
            WHEN status >= 400 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_array_length(document, '$.items') > 0 THEN 'good'
            ELSE 'empty'
        END AS outcome,
        CASE WHEN outcome = 'good' THEN json_extract(document, '$.items[*]') ELSE [] END AS items
    FROM chart_pages
),
items AS (
    SELECT
        page_id, chart_id, region, fetched_at,
        generate_subscripts(items, 1)::INT AS position, unnest(items)::VARCHAR AS text
    FROM polls
),
leaves AS (
    SELECT
        *,
        try_cast(text AS JSON) AS document,
        NOT regexp_full_match(coalesce(text, ''), '\s*') AND NOT coalesce(
            json_type(document) = 'OBJECT'
            AND coalesce(json_type(document, '$.snippet'), 'NULL') IN ('OBJECT', 'NULL')
            AND coalesce(json_type(document, '$.statistics'), 'NULL') IN ('OBJECT', 'NULL'),
            false
        ) AS corrupt,
        CASE WHEN NOT corrupt THEN document END AS payload,
        payload ->> '$.snippet.publishedAt' AS time_text,
        json_extract_string(
            payload,
            ['$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount']
        ) AS counter_texts,
        [
            CASE WHEN regexp_full_match(c, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN
                try_cast(regexp_extract(c, '[+-]') || '0' || regexp_extract(c, '^\s*[+-]?(\d*)', 1) AS BIGINT)
            END
            FOR c IN counter_texts
        ] AS counters
    FROM (SELECT * FROM log UNION ALL BY NAME SELECT * FROM items)
),
parsed AS (
    SELECT
        *,
        payload ->> '$.id' AS id,
        payload ->> '$.kind' AS kind,
        payload ->> '$.etag' AS etag,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T[\d:.]+)?')
                THEN try_cast(time_text AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
        END AS publishedAt,
        payload ->> '$.snippet.channelId' AS channelId,
        payload ->> '$.snippet.title' AS title,
        payload ->> '$.snippet.description' AS description,
        payload ->> '$.snippet.channelTitle' AS channelTitle,
        counters[1] AS viewCount,
        counters[2] AS likeCount,
        counters[3] AS commentCount
    FROM leaves
),
exported AS (
    SELECT * REPLACE (make_timestamp(epoch_us(observed_at)) AS observed_at) FROM video_records
),
checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN id IS NULL THEN 'null_id' END,
            CASE WHEN length(rtrim(id, ' ')) > 255 THEN 'long_id' END,
            CASE WHEN length(rtrim(kind, ' ')) > 255 THEN 'long_kind' END,
            CASE WHEN length(rtrim(etag, ' ')) > 255 THEN 'long_etag' END,
            CASE WHEN length(rtrim(channelId, ' ')) > 255 THEN 'long_channelId' END,
            CASE WHEN length(rtrim(channelTitle, ' ')) > 255 THEN 'long_channelTitle' END
        ) AS violations
    FROM (SELECT * FROM parsed UNION ALL BY NAME SELECT * FROM exported)
),
accepted AS (
    SELECT * REPLACE (
        left(id, 255) AS id, left(kind, 255) AS kind, left(etag, 255) AS etag,
        left(channelId, 255) AS channelId, left(channelTitle, 255) AS channelTitle
    )
    FROM checked
    WHERE violations = ''
),
messages AS (SELECT * FROM checked WHERE "offset" IS NOT NULL),
valid_messages AS (
    SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS log_order
    FROM accepted
    WHERE "offset" IS NOT NULL
),
first_messages AS (
    SELECT * FROM valid_messages QUALIFY log_order = min(log_order) OVER (PARTITION BY id)
),
last_messages AS (
    SELECT * FROM valid_messages QUALIFY log_order = max(log_order) OVER (PARTITION BY id)
),
valid_items AS (SELECT * FROM accepted WHERE page_id IS NOT NULL),
entries AS (
    SELECT * FROM valid_items
    QUALIFY row_number() OVER (PARTITION BY page_id, id ORDER BY position) = 1
),
good_pages AS (
    SELECT *, row_number() OVER (PARTITION BY chart_id ORDER BY fetched_at, page_id) AS page_number
    FROM (SELECT DISTINCT page_id, chart_id, fetched_at FROM polls WHERE outcome = 'good')
),
records AS (SELECT DISTINCT * FROM exported),
valid_records AS (SELECT DISTINCT * FROM accepted WHERE record_id IS NOT NULL),
last_records AS (
    SELECT * FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, record_id DESC) = 1
),
readings AS (
    SELECT * FROM records
    WHERE id IS NOT NULL AND viewCount >= 0
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, observed_at)
)
