-- uses: gated_orders
SELECT landing_date, landing_channel,
    count(*) AS total,
    count(*) FILTER (no_order) AS null_order_id,
    count(*) FILTER (no_customer) AS null_customer_id,
    count(*) FILTER (no_product) AS null_product_id,
    count(*) FILTER (no_store) AS null_store_id,
    count(*) FILTER (copy_no = 2) AS duplicate_order_ids,
    count(*) FILTER (bad_product) AS invalid_product_ids,
    count(*) FILTER (NOT dq_failed) AS passed,
    count(*) FILTER (dq_failed) AS failed,
    count(*) FILTER (NOT no_order AND seen_before) AS resent_rows
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY landing_date, landing_channel, nullif(order_id, '')) AS copy_no,
        EXISTS (FROM raw_orders r WHERE r.order_id = g.order_id AND r.landing_date < g.landing_date) AS seen_before
    FROM gated_orders g
)
GROUP BY landing_date, landing_channel
