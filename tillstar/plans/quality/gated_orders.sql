-- Every raw order with the gate's findings.
-- uses: landed_rows
SELECT *, no_order OR no_customer OR no_product OR no_store OR bad_product AS dq_failed
FROM (
    SELECT *,
        coalesce(order_id, '') = '' AS no_order,
        coalesce(customer_id, '') = '' AS no_customer,
        coalesce(product_id, '') = '' AS no_product,
        coalesce(store_id, '') = '' AS no_store,
        coalesce(product_id, '') <> '' AND product_id NOT IN (SELECT id::VARCHAR FROM range(1, 501) ids(id)) AS bad_product
    FROM landed_rows
)
