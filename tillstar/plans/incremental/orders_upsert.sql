-- uses: dedupe_orders, replacements = typed_rows of upsert_messages
WITH winners AS (
    SELECT * FROM (
        FROM replacements
        UNION ALL BY NAME
        SELECT nullif(trim(order_id, ' '), '') AS order_id, change_type, sent_at, correction_id
        FROM order_corrections WHERE change_type = 'delete'
    )
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC, correction_id DESC) = 1
)
SELECT order_id, customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date,
    total_amount, correction_id
FROM (
    FROM dedupe_orders ANTI JOIN winners USING (order_id)
    UNION ALL BY NAME
    FROM winners WHERE change_type = 'upsert'
)
