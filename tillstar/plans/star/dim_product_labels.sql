-- uses: typed_rows
WITH days AS (
    SELECT product_id, product_name, category, order_date AS valid_from
    FROM typed_rows
    WHERE order_date IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    GROUP BY product_id, product_name, category, order_date
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, product_name, category) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY [product_name, category]
        IS DISTINCT FROM lag([product_name, category]) OVER (PARTITION BY product_id ORDER BY valid_from)
)
SELECT product_id, (row_number() OVER in_order)::INT AS version_no, product_name, category, valid_from,
    lead(valid_from) OVER in_order - 1 AS valid_to,
    (lead(valid_from) OVER in_order IS NULL)::INT AS is_current
FROM starts
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from)
