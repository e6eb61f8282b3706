-- The stand-in name and category are picked by the remainder of the id.
-- uses: typed_rows
WITH starts AS (
    SELECT product_id, order_date AS valid_from, min(unit_price) AS price,
        lag(min(unit_price)) OVER (PARTITION BY product_id ORDER BY order_date NULLS FIRST) AS price_before
    FROM typed_rows
    GROUP BY product_id, order_date
    QUALIFY price_before IS NULL OR price <> price_before
)
SELECT (row_number() OVER in_order)::INT AS product_sk, product_id,
    ['Widget', 'Gadget', 'Doohickey'][product_id % 3 + 1] AS product_name,
    ['Electronics', 'Accessories'][product_id % 2 + 1] AS category,
    price AS unit_price, valid_from,
    lead(valid_from) OVER in_order - 1 AS valid_to,
    (lead(valid_from) OVER in_order IS NULL)::INT AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
