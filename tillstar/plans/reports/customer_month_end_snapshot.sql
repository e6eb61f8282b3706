-- uses: typed_rows, dim_date, dim_customer
SELECT snapshot_date, customer_id, customer_sk, tier, (snapshot_date - valid_from + 1)::INT AS days_in_tier,
    (
        SELECT round(sum(amount), 2)::DOUBLE FROM typed_rows o
        WHERE o.customer_id = c.customer_id AND (order_date IS NULL OR order_date <= snapshot_date)
    ) AS spend_to_date
FROM (SELECT max(date) AS snapshot_date FROM dim_date GROUP BY year, month)
JOIN dim_customer c ON snapshot_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
WHERE customer_id IS NOT NULL
