-- uses: typed_rows
SELECT order_date, store_id, channel,
    count(*) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
    count(*) FILTER (landing_date > order_date) AS late_orders
FROM typed_rows
GROUP BY order_date, store_id, channel
