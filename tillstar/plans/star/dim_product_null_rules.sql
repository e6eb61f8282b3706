-- uses: daily_min_price
WITH days AS (
    SELECT unnest(['version', 'skip']) AS null_rule, product_id, unit_price, order_date AS valid_from
    FROM daily_min_price
    WHERE order_date IS NOT NULL
), starts AS (
    SELECT * FROM days
    WHERE null_rule = 'version' OR unit_price IS NOT NULL
    QUALIFY [unit_price] IS DISTINCT FROM lag([unit_price]) OVER (PARTITION BY null_rule, product_id ORDER BY valid_from)
)
SELECT null_rule, product_id, (row_number() OVER in_order)::INT AS product_sk, unit_price, valid_from,
    lead(valid_from) OVER in_order - 1 AS valid_to,
    (lead(valid_from) OVER in_order IS NULL)::INT AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY null_rule, product_id ORDER BY valid_from)
