-- uses: staging_orders, quarantine_orders, fact_sales_keyed, dim_customer, customer_profile_history
WITH deleted AS (
    SELECT try_cast(regexp_extract(trim(customer_id, ' '), '^[+-]?[0-9]+$') AS INT) AS number
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
        AND change_type = 'delete'
), stored AS (
    SELECT table_name, try_cast(regexp_extract(trim(id, ' '), '^[+-]?[0-9]+$') AS INT) AS number
    FROM (
        SELECT 'staging_orders' AS table_name, customer_id AS id FROM staging_orders
        UNION ALL SELECT 'quarantine_orders', customer_id FROM quarantine_orders
        UNION ALL SELECT 'fact_sales_keyed', customer_id::VARCHAR FROM fact_sales_keyed
        UNION ALL SELECT 'dim_customer', customer_id::VARCHAR FROM dim_customer
        UNION ALL SELECT 'customer_profile_history', customer_id FROM customer_profile_history
    )
)
SELECT table_name, count(erased) AS rows_before, count(*) FILTER (erased) AS erased_rows,
    rows_before - if(table_name LIKE '%customer%', erased_rows, 0) AS rows_after,
    count(DISTINCT number) FILTER (NOT erased) AS customers_after
FROM unnest(['staging_orders', 'quarantine_orders', 'fact_sales_keyed', 'dim_customer', 'customer_profile_history'])
    names(table_name)
LEFT JOIN (SELECT *, coalesce(number IN (FROM deleted), false) AS erased FROM stored) USING (table_name)
GROUP BY table_name
