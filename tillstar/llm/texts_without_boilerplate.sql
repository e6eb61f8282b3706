-- For documents with unique ids.
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS is_boilerplate FROM lines
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), ''), NULL) AS text,
    count(line) AS n_lines,
    count(line) FILTER (is_boilerplate) AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
