-- uses: orders_by_old_versions
SELECT if(is_new, 'insert', 'restate') AS change, order_id, order_date, total_amount,
    if(is_new, NULL, o.old_product_sk) AS old_product_sk, p.product_sk,
    if(is_new, NULL, o.old_customer_sk) AS old_customer_sk, c.customer_sk
FROM (SELECT *, landing_date > (SELECT max(landing_date) - 7 FROM raw_orders) AS is_new FROM orders_by_old_versions) o
WHERE is_new OR o.old_product_sk IS DISTINCT FROM p.product_sk OR o.old_customer_sk IS DISTINCT FROM c.customer_sk
