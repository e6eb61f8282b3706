-- uses: dim_date, dim_customer
SELECT date, tier,
    count(*) FILTER (date BETWEEN valid_from AND coalesce(valid_to, 'infinity')) AS customers,
    count(*) FILTER (valid_from = date) AS entered,
    count(*) FILTER (valid_to = date - 1) AS exited
FROM (SELECT date, unnest(['Bronze', 'Silver', 'Gold']) AS tier FROM dim_date)
LEFT JOIN (FROM dim_customer WHERE customer_id IS NOT NULL AND valid_from IS NOT NULL) USING (tier)
GROUP BY date, tier
