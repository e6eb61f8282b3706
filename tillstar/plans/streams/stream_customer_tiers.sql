-- uses: typed_rows, dim_customer
SELECT customer_id, count(*) AS order_count, round(sum(amount), 2)::DOUBLE AS spend, max(order_date) AS last_order_date, tier
FROM typed_rows JOIN (FROM dim_customer WHERE is_current = 1) USING (customer_id)
GROUP BY customer_id, tier
