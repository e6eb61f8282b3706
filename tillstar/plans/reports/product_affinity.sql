-- uses: typed_rows
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (
        SELECT DISTINCT customer_id, order_date, product_id FROM typed_rows
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS both_baskets,
    a.baskets AS a_baskets, b.baskets AS b_baskets,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
