WITH names AS (
    SELECT unnest(['order_id', 'customer_id', 'product_id', 'product_name', 'category', 'store_id', 'channel',
                   'quantity', 'unit_price', 'order_date']) AS column_name
), cells AS (
    SELECT column_name, nullif(cell, '') AS value, count(*) OVER (PARTITION BY column_name, cell) AS copies
    FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date))
)
SELECT column_name,
    count(copies) AS row_count,
    count(copies) - count(value) AS null_count,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
