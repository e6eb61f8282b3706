-- uses: typed_rows
SELECT order_date,
    count(*) AS order_count,
    count(*) FILTER (delay < 0) AS early_orders,
    count(*) FILTER (delay = 0) AS same_day_orders,
    count(*) FILTER (delay > 0) AS late_orders,
    max(delay) AS max_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS delay_95
FROM (SELECT order_date, (landing_date - order_date)::INT AS delay FROM typed_rows WHERE order_date IS NOT NULL)
GROUP BY order_date
