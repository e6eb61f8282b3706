-- The tier periods that can be placed in time.
SELECT *, coalesce(valid_to, 'infinity') AS last_day
FROM loyalty_periods
WHERE customer_id IS NOT NULL AND valid_from <= last_day
