SELECT
    count(*) AS total,
    count(*) FILTER (coalesce(order_id, '') = '') AS null_order_id,
    count(*) FILTER (coalesce(customer_id, '') = '') AS null_customer_id,
    count(*) FILTER (coalesce(product_id, '') = '') AS null_product_id,
    count(*) FILTER (coalesce(product_name, '') = '') AS null_product_name,
    count(*) FILTER (coalesce(category, '') = '') AS null_category,
    count(*) FILTER (coalesce(store_id, '') = '') AS null_store_id,
    count(*) FILTER (coalesce(channel, '') = '') AS null_channel,
    count(*) FILTER (coalesce(quantity, '') = '') AS null_quantity,
    count(*) FILTER (coalesce(unit_price, '') = '') AS null_unit_price,
    count(*) FILTER (coalesce(order_date, '') = '') AS null_order_date
FROM raw_orders
