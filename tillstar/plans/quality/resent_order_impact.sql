-- uses: typed_rows
WITH numbered AS (
    SELECT customer_id, amount, row_number() OVER (
        PARTITION BY order_id, CASE WHEN regexp_full_match(coalesce(order_id, ''), '[0-]*') THEN
            (customer_id, product_id, product_name, category, store_id, channel, quantity, unit_price, order_date) END
        ORDER BY landing_date DESC, customer_id, product_id, product_name, category, store_id, channel, quantity,
            unit_price, order_date
    ) AS copy_no
    FROM typed_rows
)
SELECT customer_id,
    count(*) FILTER (copy_no > 1) AS extra_copies,
    round(sum(amount), 2)::DOUBLE AS spend,
    coalesce(round(sum(amount) FILTER (copy_no = 1), 2), 0)::DOUBLE AS true_spend,
    CASE WHEN spend < 100 THEN 'Bronze' WHEN spend < 500 THEN 'Silver' ELSE 'Gold' END AS tier,
    CASE WHEN true_spend < 100 THEN 'Bronze' WHEN true_spend < 500 THEN 'Silver' ELSE 'Gold' END AS true_tier
FROM numbered
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING spend > true_spend
