-- uses: typed_rows
SELECT product_id, count(*) AS day_count,
    CASE WHEN count(*) >= 3 AND count(DISTINCT x) > 1 THEN round(regr_slope(y, x), 6) END AS elasticity,
    CASE WHEN count(*) >= 3 AND count(DISTINCT x) > 1 THEN round(regr_intercept(y, x), 6) END AS intercept
FROM (
    SELECT product_id, ln(min(unit_price)) AS x, ln(sum(quantity)) AS y
    FROM typed_rows
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY product_id, order_date
)
GROUP BY product_id
