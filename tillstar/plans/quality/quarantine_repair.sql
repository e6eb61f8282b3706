-- uses: quarantine_orders
SELECT *,
    repaired_product_id IS NOT NULL AND order_id IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL AS released
FROM (
    SELECT order_id, customer_id, product_id, store_id, source_file,
        CASE WHEN regexp_full_match(trim(product_id, ' '), '[0-9]+(\.0+)?')
                  AND try_cast(product_id AS DOUBLE) BETWEEN 1 AND 500
             THEN try_cast(product_id AS DOUBLE)::INT::VARCHAR END AS repaired_product_id
    FROM quarantine_orders
)
