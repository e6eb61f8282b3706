-- The rows that the gate reads.
SELECT *, 'date=' || landing_date || '/channel=' || landing_channel || '/orders.csv' AS source_file
FROM raw_orders
