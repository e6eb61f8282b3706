-- uses: typed_rows, dim_date, dim_customer
WITH visits AS (
    SELECT DISTINCT customer_id, date_trunc('week', order_date)::DATE AS monday
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), weeks AS (
    SELECT customer_id, min(monday) AS cohort_week,
        unnest(generate_series(min(monday), (SELECT max(date) FROM dim_date), INTERVAL 7 DAY))::DATE AS week
    FROM visits
    GROUP BY customer_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
    count(*) AS cohort_size,
    count(v.monday) AS active_customers,
    count(v.monday) / count(*) AS retention,
    count(*) FILTER (tier = 'Gold') AS gold_customers
FROM weeks w
LEFT JOIN visits v ON v.customer_id = w.customer_id AND v.monday = week
LEFT JOIN dim_customer c ON c.customer_id = w.customer_id AND week + 6 BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY cohort_week, week
