-- uses: gated_orders
SELECT
    count(*) AS total,
    count(*) FILTER (no_order) AS null_order_id,
    count(*) FILTER (no_customer) AS null_customer_id,
    count(*) FILTER (no_product) AS null_product_id,
    count(*) FILTER (no_store) AS null_store_id,
    (SELECT count(*) FROM (SELECT 1 FROM gated_orders GROUP BY nullif(order_id, '') HAVING count(*) > 1))
        AS duplicate_order_ids,
    count(*) FILTER (bad_product) AS invalid_product_ids,
    count(*) FILTER (NOT dq_failed) AS passed,
    count(*) FILTER (dq_failed) AS failed
FROM gated_orders
