-- uses: matched_orders
SELECT order_id, customer_id, product_id, store_id, order_date,
    sha256(product_id || '|' || p.valid_from) AS product_key,
    sha256(customer_id || '|' || c.valid_from) AS customer_key,
    quantity, total_amount
FROM matched_orders
