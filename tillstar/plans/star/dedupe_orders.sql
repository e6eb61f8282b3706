-- uses: typed_rows
SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date,
    total_amount, landing_date, count(*) OVER (PARTITION BY order_id) AS copies
FROM typed_rows
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY landing_date DESC, customer_id, product_id, product_name, category, store_id, channel, quantity,
        unit_price, order_date
) = 1
