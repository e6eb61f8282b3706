-- Walks through each customer's days with a product, carrying the units that they still hold.
-- uses: typed_rows
WITH RECURSIVE trading_days AS (
    SELECT customer_id, product_id, order_date,
        sum(quantity)::BIGINT AS net_units,
        sum(greatest(-quantity::BIGINT, 0))::BIGINT AS returned_units,
        row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_date) AS step
    FROM typed_rows
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY customer_id, product_id, order_date
), walk AS (
    SELECT *, net_units AS held FROM trading_days WHERE step = 1
    UNION ALL
    SELECT d.*, greatest(walk.held, 0) + d.net_units
    FROM walk
    JOIN trading_days d ON d.customer_id = walk.customer_id AND d.product_id = walk.product_id AND d.step = walk.step + 1
)
SELECT customer_id, product_id, order_date, returned_units, -held AS unmatched_units FROM walk WHERE held < 0
