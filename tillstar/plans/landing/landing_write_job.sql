SELECT
    nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
    nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(store_id, '') AS store_id,
    nullif(channel, '') AS channel, nullif(quantity, '') AS quantity, nullif(unit_price, '') AS unit_price,
    nullif(order_date, '') AS order_date, landing_date, landing_channel
FROM raw_orders
