-- Each table gets one extra row of nulls, taken off again below, so that an empty table still lists its columns.
-- uses: dim_date, dim_store, dim_product, dim_customer, fact_sales
WITH products AS (
    SELECT * REPLACE (round(unit_price::DECIMAL(38, 6), 2) AS unit_price) FROM dim_product
), facts AS (
    SELECT * REPLACE (
        round(unit_price::DECIMAL(38, 6), 2) AS unit_price, round(total_amount::DECIMAL(38, 6), 2) AS total_amount
    )
    FROM fact_sales
), cells AS (
    SELECT 'dim_date' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date UNION ALL BY NAME SELECT NULL AS date)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_store', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_store UNION ALL BY NAME SELECT NULL AS store_id)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products UNION ALL BY NAME SELECT NULL AS product_id)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customer', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer UNION ALL BY NAME SELECT NULL AS customer_id)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facts UNION ALL BY NAME SELECT NULL AS order_id)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) - 1 AS row_count, count(*) - count(value) - 1 AS null_count,
    count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY table_name, column_name
