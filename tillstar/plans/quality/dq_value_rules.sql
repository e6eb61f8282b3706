-- uses: typed_rows
SELECT rule_name, checked_rows, broken_rows
FROM (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (customer_id IS NULL) AS no_customer_id,
        count(*) FILTER (store_id IS NULL) AS no_store_id,
        count(*) FILTER (quantity IS NULL) AS no_quantity,
        count(*) FILTER (unit_price IS NULL) AS no_unit_price,
        count(*) FILTER (order_date IS NULL) AS no_order_date,
        count(*) FILTER (quantity < 1 OR quantity > 5) AS quantity_range,
        count(*) FILTER (unit_price < 5 OR unit_price > 500) AS price_range,
        count(*) FILTER (order_date > landing_date) AS future_date,
        count(*) FILTER (coalesce(channel, '') NOT IN ('online', 'in-store')) AS unknown_channel
    FROM typed_rows
) UNPIVOT (broken_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))
