SELECT key_column, key_value, count(*) AS row_count, min(landing_date) AS first_landed
FROM (
    SELECT 'product_id' AS key_column, product_id AS key_value, landing_date
    FROM raw_orders ANTI JOIN product_catalog USING (product_id)
    UNION ALL
    SELECT 'store_id', store_id, landing_date FROM raw_orders ANTI JOIN store_directory USING (store_id)
    UNION ALL
    SELECT 'customer_id', customer_id, landing_date FROM raw_orders ANTI JOIN customer_updates USING (customer_id)
)
WHERE key_value <> ''
GROUP BY key_column, key_value
