-- The corrections that carry a whole order.
SELECT * FROM order_corrections WHERE change_type = 'upsert'
