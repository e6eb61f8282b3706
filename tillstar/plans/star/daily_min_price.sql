-- uses: typed_rows
SELECT *, lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date NULLS FIRST) AS previous_price
FROM (
    SELECT product_id, order_date, min(unit_price) AS unit_price, count(*) AS order_count
    FROM typed_rows
    GROUP BY product_id, order_date
)
