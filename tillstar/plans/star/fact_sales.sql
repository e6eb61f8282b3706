-- uses: matched_orders
SELECT order_id, p.product_sk, c.customer_sk, store_id, order_date, quantity, unit_price, total_amount, channel
FROM matched_orders
