-- The raw orders that landed before the last seven days.
SELECT * FROM raw_orders WHERE landing_date <= (SELECT max(landing_date) - 7 FROM raw_orders)
