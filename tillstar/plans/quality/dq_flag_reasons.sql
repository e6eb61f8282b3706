-- uses: gated_orders
SELECT order_id, customer_id, product_id, store_id, landing_date, dq_failed,
    nullif(concat_ws(',',
        CASE WHEN no_order THEN 'null_order_id' END,
        CASE WHEN no_customer THEN 'null_customer_id' END,
        CASE WHEN no_product THEN 'null_product_id' END,
        CASE WHEN no_store THEN 'null_store_id' END,
        CASE WHEN bad_product THEN 'invalid_product_id' END), '') AS reasons
FROM gated_orders
