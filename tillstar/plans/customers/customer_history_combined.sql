-- uses: dim_customer, customer_profile_history
WITH cuts AS (
    SELECT customer_id::VARCHAR AS id, valid_from AS day FROM dim_customer
    UNION
    SELECT customer_id, unnest([valid_from, valid_to + 1]) FROM customer_profile_history
)
SELECT t.customer_id, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) - 1 AS valid_to,
    t.customer_sk, t.tier, p.version_no AS profile_version, p.customer_name, p.email, p.city
FROM cuts
JOIN dim_customer t ON t.customer_id::VARCHAR = id AND day BETWEEN t.valid_from AND coalesce(t.valid_to, 'infinity')
LEFT JOIN customer_profile_history p ON p.customer_id = id AND day BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity')
