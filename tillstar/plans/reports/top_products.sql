-- uses: typed_rows, dim_store, dim_product
SELECT region, month, (row_number() OVER (PARTITION BY region, month ORDER BY revenue DESC, product_id))::INT AS rank_no,
    product_id, revenue, units, unit_price AS current_price
FROM (
    SELECT region, month, product_id, round(sum(amount), 2)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
    FROM typed_rows JOIN dim_store USING (store_id)
    WHERE order_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY region, month, product_id
)
JOIN (FROM dim_product WHERE is_current = 1) USING (product_id)
QUALIFY rank_no <= 10
