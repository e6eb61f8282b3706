-- uses: period_stretches
WITH turns AS (
    SELECT *, CASE WHEN period_id IS NOT NULL THEN [tier] END AS state
    FROM period_stretches
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY day))::INT AS version_no,
    tier, day AS valid_from, valid_to, (valid_to IS NULL)::INT AS is_current
FROM (SELECT *, lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS valid_to FROM turns)
WHERE state IS NOT NULL
