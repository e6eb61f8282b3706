-- uses: typed_rows
SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST) AS previous_tier
FROM (
    SELECT *, CASE WHEN cumulative_spend < 100 THEN 'Bronze' WHEN cumulative_spend < 500 THEN 'Silver' ELSE 'Gold' END AS tier
    FROM (
        SELECT customer_id, order_date,
            round(sum(amount), 2)::DOUBLE AS daily_spend,
            round(sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST), 2)::DOUBLE
                AS cumulative_spend
        FROM typed_rows
        GROUP BY customer_id, order_date
    )
)
