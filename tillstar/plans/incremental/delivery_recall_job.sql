-- uses: worst_delivery, stored = matched_orders of landing_scan
-- uses: products = dim_product of unrecalled_rows, customers = dim_customer of unrecalled_rows
SELECT if(recalled, 'delete', 'restate') AS change, source_file, order_id, order_date, total_amount,
    o.p.product_sk AS old_product_sk, np.product_sk, o.c.customer_sk AS old_customer_sk, nc.customer_sk
FROM (SELECT *, split_part(source_file, '/', 2) IN (FROM worst_delivery) AS recalled FROM stored) o
LEFT JOIN products np
    ON np.product_id = if(recalled, NULL, o.product_id)
    AND o.order_date BETWEEN np.valid_from AND coalesce(np.valid_to, 'infinity')
LEFT JOIN customers nc
    ON nc.customer_id = if(recalled, NULL, o.customer_id)
    AND o.order_date BETWEEN nc.valid_from AND coalesce(nc.valid_to, 'infinity')
WHERE recalled OR o.p.product_sk IS DISTINCT FROM np.product_sk OR o.c.customer_sk IS DISTINCT FROM nc.customer_sk
