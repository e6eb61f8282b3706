-- The stand-in city is picked by the signed remainder of the id.
-- uses: customer_running_spend
SELECT (row_number() OVER in_order)::INT AS customer_sk, customer_id,
    'Customer ' || customer_id AS customer_name,
    'Customer ' || customer_id || '@example.com' AS email,
    CASE customer_id % 4 WHEN 0 THEN 'New York' WHEN 1 THEN 'Los Angeles' WHEN 2 THEN 'Chicago' ELSE 'Houston' END AS city,
    tier, order_date AS valid_from,
    lead(order_date) OVER in_order - 1 AS valid_to,
    (lead(order_date) OVER in_order IS NULL)::INT AS is_current
FROM customer_running_spend
WHERE tier IS DISTINCT FROM previous_tier
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST)
