-- uses: matched_orders
SELECT order_id, product_id, order_date, unit_price, p.product_sk, p.unit_price AS version_price
FROM matched_orders
