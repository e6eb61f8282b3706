-- The stretches between a customer's period boundaries, each with its winning period, or nulls in a gap.
-- uses: usable_periods
WITH cuts AS (
    SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) - 1 AS until
    FROM (SELECT DISTINCT customer_id, unnest([valid_from, valid_to + 1]) AS day FROM usable_periods)
    WHERE day IS NOT NULL
)
SELECT c.*, p.period_id, p.tier
FROM cuts c
LEFT JOIN usable_periods p ON p.customer_id = c.customer_id AND c.day BETWEEN p.valid_from AND p.last_day
QUALIFY row_number() OVER (PARTITION BY c.customer_id, c.day ORDER BY p.valid_from DESC, p.period_id DESC) = 1
