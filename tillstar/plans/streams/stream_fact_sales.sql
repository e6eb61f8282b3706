-- uses: orders_by_old_versions
SELECT order_id, customer_id, product_id, order_date, total_amount, old_product_sk AS product_sk,
    old_customer_sk AS customer_sk, old_product_sk IS NULL OR old_customer_sk IS NULL AS unresolved
FROM orders_by_old_versions
