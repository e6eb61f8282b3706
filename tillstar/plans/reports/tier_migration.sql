-- uses: dim_customer
SELECT strftime(b.valid_from, '%Y-%m') AS month, a.tier AS from_tier, b.tier AS to_tier,
    count(*) AS moves,
    count(DISTINCT a.customer_id) AS customers,
    median(b.valid_from - a.valid_from) AS median_days,
    max(b.valid_from - a.valid_from)::INT AS max_days
FROM dim_customer a JOIN dim_customer b ON b.customer_id = a.customer_id AND b.customer_sk = a.customer_sk + 1
WHERE a.valid_from IS NOT NULL
GROUP BY 1, 2, 3
