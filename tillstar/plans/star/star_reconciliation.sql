-- uses: gated_orders, matched_orders
SELECT landing_date,
    count(*) AS landed_rows,
    count(*) FILTER (dq_failed) AS quarantined_rows,
    count(*) FILTER (NOT dq_failed) AS fact_rows,
    count(*) FILTER (NOT dq_failed AND product_sk IS NULL) AS no_product_version,
    count(*) FILTER (NOT dq_failed AND customer_sk IS NULL) AS no_customer_version,
    count(*) FILTER (NOT dq_failed AND store_id IS NULL) AS no_store,
    count(*) FILTER (NOT dq_failed AND order_date IS NULL) AS no_date,
    round(coalesce(sum(money), 0), 2)::DOUBLE AS amount,
    round(coalesce(sum(money) FILTER (
        product_sk IS NULL OR customer_sk IS NULL OR store_id IS NULL OR order_date IS NULL
    ), 0), 2)::DOUBLE AS unmatched_amount
FROM (
    SELECT landing_date, dq_failed, p.product_sk, c.customer_sk, store_id, order_date, amount AS money FROM matched_orders
    UNION ALL BY NAME
    SELECT landing_date, dq_failed FROM gated_orders WHERE dq_failed
)
GROUP BY landing_date
