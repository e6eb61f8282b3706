-- uses: staged_rows
SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date
FROM staged_rows
