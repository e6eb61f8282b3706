SELECT c.*, landing_date, quantity AS landed_quantity
FROM (SELECT DISTINCT correction_id, change_type, order_id, sent_at::DATE AS sent_date FROM order_corrections) c
LEFT JOIN raw_orders o ON nullif(o.order_id, '') = c.order_id AND landing_date BETWEEN sent_date - 14 AND sent_date + 3
