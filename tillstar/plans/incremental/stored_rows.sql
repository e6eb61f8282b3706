-- Every row of the seven warehouse tables, as text.
-- uses: staging_orders, quarantine_orders, dim_date, dim_store, dim_product, dim_customer, fact_sales
SELECT 'staging' AS table_name, t::VARCHAR AS content FROM staging_orders t
UNION ALL SELECT 'quarantine', t::VARCHAR FROM quarantine_orders t
UNION ALL SELECT 'dim_date', t::VARCHAR FROM dim_date t
UNION ALL SELECT 'dim_store', t::VARCHAR FROM dim_store t
UNION ALL SELECT 'dim_product', t::VARCHAR FROM dim_product t
UNION ALL SELECT 'dim_customer', t::VARCHAR FROM dim_customer t
UNION ALL SELECT 'fact_sales', t::VARCHAR FROM fact_sales t
