-- uses: typed_rows
SELECT *,
    CASE WHEN unit_price <= 0 THEN 'not_positive'
         WHEN unit_price < median_price / 4 THEN 'low'
         WHEN unit_price > median_price * 4 THEN 'high' END AS kind
FROM (
    SELECT order_id, product_id, order_date, unit_price,
        median(unit_price) FILTER (unit_price > 0) OVER (PARTITION BY product_id, month) AS median_price
    FROM typed_rows
    WHERE order_date IS NOT NULL
)
WHERE kind IS NOT NULL
