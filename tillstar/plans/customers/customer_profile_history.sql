WITH days AS (
    SELECT *, changed_at::DATE AS day, CASE WHEN change_type = 'upsert' THEN [customer_name, email, city] END AS profile
    FROM customer_updates
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at::DATE ORDER BY changed_at DESC, update_id DESC) = 1
), turns AS (
    SELECT * FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS version_no,
    customer_name, email, city, day AS valid_from, valid_to, (valid_to IS NULL)::INT AS is_current
FROM (SELECT *, (SELECT min(n.day) - 1 FROM turns n WHERE n.customer_id = t.customer_id AND n.day > t.day) AS valid_to FROM turns t)
WHERE profile IS NOT NULL
