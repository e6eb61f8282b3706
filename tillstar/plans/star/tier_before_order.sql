-- uses: typed_rows
SELECT *, CASE WHEN prior_spend < 100 THEN 'Bronze' WHEN prior_spend < 500 THEN 'Silver' WHEN prior_spend >= 500 THEN 'Gold' END
    AS prior_tier
FROM (
    SELECT order_id, customer_id, order_date,
        CASE WHEN customer_id IS NOT NULL AND order_date IS NOT NULL THEN (
            SELECT round(coalesce(sum(e.amount), 0), 2)::DOUBLE FROM typed_rows e
            WHERE e.customer_id = o.customer_id AND e.order_date < o.order_date
        ) END AS prior_spend
    FROM typed_rows o
)
