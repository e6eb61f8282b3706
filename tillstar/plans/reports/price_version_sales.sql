-- uses: matched_orders, dim_date
SELECT *, units / valid_days AS units_per_day,
    lag(unit_price) OVER in_order AS previous_price,
    lag(units / valid_days) OVER in_order AS previous_units_per_day
FROM (
    SELECT product_id, p.product_sk, p.unit_price,
        (coalesce(p.valid_to, (SELECT max(date) FROM dim_date)) - p.valid_from + 1)::INT AS valid_days,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        round(coalesce(sum(amount), 0), 2)::DOUBLE AS revenue,
        round(coalesce(sum((quantity * (o.unit_price - p.unit_price))::DECIMAL(38, 6)), 0), 2)::DOUBLE AS price_premium
    FROM matched_orders o
    WHERE p.product_sk IS NOT NULL
    GROUP BY product_id, p
)
WINDOW in_order AS (PARTITION BY product_id ORDER BY product_sk)
