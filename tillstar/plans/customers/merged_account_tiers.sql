-- uses: typed_rows
WITH RECURSIVE requests AS (
    SELECT merged_at, merge_id,
        try_cast(regexp_extract(trim(from_customer_id, ' '), '^[+-]?[0-9]+$') AS INT) AS source,
        try_cast(regexp_extract(trim(into_customer_id, ' '), '^[+-]?[0-9]+$') AS INT) AS target
    FROM account_merges
    WHERE source IS NOT NULL AND target IS NOT NULL
), pointers AS (
    SELECT source, target FROM requests
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY merged_at DESC, merge_id DESC) = 1
), reach (origin, reached) AS (
    FROM pointers
    UNION
    SELECT origin, target FROM reach JOIN pointers ON source = reached
), survivors AS (
    SELECT origin, min(reached) AS survivor
    FROM reach
    WHERE reached NOT IN (SELECT source FROM pointers) OR reached IN (SELECT origin FROM reach WHERE origin = reached)
    GROUP BY origin
), accounts AS (
    SELECT customer_id, sum(amount) AS spend
    FROM (SELECT customer_id, amount FROM typed_rows UNION ALL SELECT unnest([source, target]), NULL FROM requests)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, CASE WHEN combined_spend < 100 THEN 'Bronze' WHEN combined_spend < 500 THEN 'Silver' ELSE 'Gold' END AS tier
FROM (
    SELECT customer_id, coalesce(survivor, customer_id) AS survivor_id,
        count(*) OVER family AS account_count,
        round(coalesce(sum(spend) OVER family, 0), 2)::DOUBLE AS combined_spend
    FROM accounts LEFT JOIN survivors ON origin = customer_id
    WINDOW family AS (PARTITION BY coalesce(survivor, customer_id))
)
