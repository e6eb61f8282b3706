-- uses: matched_orders, dim_store, dim_date
SELECT order_id, customer_id, product_id, o.store_id, order_date, channel, quantity, total_amount,
    o.p.product_name, o.p.category, o.p.unit_price AS version_price, o.c.tier,
    s.city AS store_city, s.region, d.quarter, d.day_of_week, d.is_weekend
FROM matched_orders o
LEFT JOIN dim_store s ON s.store_id = o.store_id
LEFT JOIN dim_date d ON d.date = o.order_date
