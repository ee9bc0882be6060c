WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, number)
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, bare, true AS dropped
    FROM lines JOIN sites USING (source)
    WHERE bare <> ''
    GROUP BY source, bare, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.05
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (dropped IS NULL), '') AS text,
           count(dropped) AS lines_removed
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
