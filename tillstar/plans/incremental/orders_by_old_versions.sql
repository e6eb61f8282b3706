-- Every matched order, also with the versions that the dimensions of a week ago give it.
-- uses: matched_orders, old_products = dim_product of earlier_rows, old_customers = dim_customer of earlier_rows
SELECT o.*, op.product_sk AS old_product_sk, oc.customer_sk AS old_customer_sk
FROM matched_orders o
LEFT JOIN old_products op
    ON op.product_id = o.product_id AND o.order_date BETWEEN op.valid_from AND coalesce(op.valid_to, 'infinity')
LEFT JOIN old_customers oc
    ON oc.customer_id = o.customer_id AND o.order_date BETWEEN oc.valid_from AND coalesce(oc.valid_to, 'infinity')
