-- uses: matched_orders, dim_customer
SELECT month, o.c.tier AS tier_at_sale, latest.tier AS tier_now,
    count(*) AS order_count,
    count(DISTINCT o.customer_id) AS customers,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue
FROM matched_orders o LEFT JOIN dim_customer latest ON latest.customer_id = o.customer_id AND latest.is_current = 1
GROUP BY 1, 2, 3
