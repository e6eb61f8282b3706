SELECT nullif(order_id, '') AS order_id,
    count(*) AS row_count,
    count(DISTINCT [customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date])
        AS variant_count,
    count(DISTINCT (landing_date, landing_channel)) AS folder_count,
    min(landing_date) AS first_landed,
    max(landing_date) AS last_landed
FROM raw_orders
GROUP BY 1
HAVING count(*) > 1
