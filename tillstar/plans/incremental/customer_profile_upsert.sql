SELECT customer_id, update_id, customer_name, email, card_no, city
FROM customer_updates
WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type = 'upsert'
