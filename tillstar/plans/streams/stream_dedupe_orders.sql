-- uses: staged_rows
WITH sightings AS (
    SELECT DISTINCT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price,
        order_date, landing_date,
        [order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date]
            AS content
    FROM staged_rows
)
SELECT * EXCLUDE (content)
FROM sightings
QUALIFY coalesce(landing_date - lag(landing_date) OVER (PARTITION BY content ORDER BY landing_date) > 7, true)
