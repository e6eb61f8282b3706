-- The passed rows without outer spaces, with what is known of their origin.
-- uses: gated_orders
SELECT * REPLACE (
    nullif(trim(order_id, ' '), '') AS order_id,
    nullif(trim(customer_id, ' '), '') AS customer_id,
    nullif(trim(product_name, ' '), '') AS product_name,
    nullif(trim(category, ' '), '') AS category,
    nullif(trim(store_id, ' '), '') AS store_id,
    nullif(trim(channel, ' '), '') AS channel,
    nullif(trim(quantity, ' '), '') AS quantity,
    nullif(trim(unit_price, ' '), '') AS unit_price,
    nullif(trim(order_date, ' '), '') AS order_date
)
FROM gated_orders
WHERE NOT dq_failed
