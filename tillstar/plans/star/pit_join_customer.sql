-- uses: matched_orders
SELECT order_id, customer_id, order_date, c.customer_sk, c.tier
FROM matched_orders
