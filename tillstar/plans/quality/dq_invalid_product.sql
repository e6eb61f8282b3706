-- uses: gated_orders
SELECT product_id, count(*) AS row_count, min(landing_date) AS first_landed
FROM gated_orders
WHERE bad_product
GROUP BY product_id
