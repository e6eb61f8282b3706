-- The passed rows typed, with their origin, their month and their amount as an exact decimal.
-- uses: staged_rows
SELECT *,
    quantity * unit_price AS total_amount,
    (quantity * unit_price)::DECIMAL(38, 9) AS amount,
    strftime(order_date, '%Y-%m') AS month
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(customer_id, '^[+-]?[0-9]+$') AS INT) AS customer_id,
        try_cast(product_id AS INT) AS product_id,
        try_cast(regexp_extract(store_id, '^[+-]?[0-9]+$') AS INT) AS store_id,
        try_cast(regexp_extract(quantity, '^[+-]?[0-9]+$') AS INT) AS quantity,
        CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(unit_price AS DOUBLE))
             THEN try_cast(unit_price AS DOUBLE) END AS unit_price,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND order_date >= '0001'
             THEN try_cast(order_date AS DATE) END AS order_date
    )
    FROM staged_rows
)
