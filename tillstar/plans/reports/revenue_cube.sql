-- uses: sales_wide
SELECT grouping(region, category, month)::INT AS rolled_up, region, category, month,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    round(coalesce(sum(total_amount::DECIMAL(38, 6)), 0), 2)::DOUBLE AS revenue
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM sales_wide)
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
