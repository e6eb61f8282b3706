-- uses: typed_rows, dim_store, dim_date
WITH days AS (
    SELECT g.store_id, g.date, count(o.store_id) AS order_count, coalesce(sum(amount), 0) AS amount
    FROM (SELECT store_id, unnest((SELECT list(date) FROM dim_date)) AS date FROM dim_store) g
    LEFT JOIN typed_rows o ON o.store_id = g.store_id AND o.order_date = g.date
    GROUP BY g.store_id, g.date
)
SELECT d.store_id, d.date, d.order_count,
    round(d.amount, 2)::DOUBLE AS revenue,
    round(sum(e.amount) FILTER (e.date > d.date - 7), 2)::DOUBLE AS revenue_7d,
    round(sum(e.amount) FILTER (month(e.date) = month(d.date)), 2)::DOUBLE AS revenue_mtd,
    round(sum(e.amount) FILTER (e.date = d.date - 7), 2)::DOUBLE AS revenue_week_before
FROM days d JOIN days e ON e.store_id = d.store_id AND e.date BETWEEN d.date - 30 AND d.date
GROUP BY d.store_id, d.date, d.order_count, d.amount
