WITH items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, least(len(words), 10) AS width, words
    FROM (
        SELECT item_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
        FROM benchmark
    )
    WHERE len(words) > 0
),
windows AS (
    SELECT DISTINCT item_id, width, words[first:first + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS first FROM items)
),
texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
phrases AS (
    SELECT row_no, unnest(firsts) AS first, unnest(list_transform(firsts, lambda i: words[i:i + width - 1])) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS firsts FROM texts, (SELECT DISTINCT width FROM windows))
),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT row_no, item_id, unnest(range(first, first + width)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
