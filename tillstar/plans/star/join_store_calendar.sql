-- uses: typed_rows, dim_store, dim_date
SELECT order_id, o.store_id, order_date, total_amount, s.* EXCLUDE (store_id), d.* EXCLUDE (date)
FROM typed_rows o
LEFT JOIN dim_store s ON s.store_id = o.store_id
LEFT JOIN dim_date d ON d.date = o.order_date
