-- uses: typed_rows, usable_periods
SELECT order_id, o.customer_id, order_date, count(period_id) OVER (PARTITION BY row_no) AS match_count, period_id, tier
FROM (SELECT *, row_number() OVER () AS row_no FROM typed_rows) o
LEFT JOIN usable_periods p ON p.customer_id = o.customer_id::VARCHAR AND order_date BETWEEN valid_from AND last_day
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY valid_from DESC, period_id DESC) = 1
