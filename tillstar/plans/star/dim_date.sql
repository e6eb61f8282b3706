-- uses: typed_rows
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, quarter(date)::INT AS quarter,
    strftime(date, '%a') AS day_of_week, (isodow(date) >= 6)::INT AS is_weekend
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date FROM typed_rows)
