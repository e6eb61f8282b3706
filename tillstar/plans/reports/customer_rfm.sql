-- uses: typed_rows
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(*) AS frequency, round(sum(amount), 2)::DOUBLE AS spend
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id
)
