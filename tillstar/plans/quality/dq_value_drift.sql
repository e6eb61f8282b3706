WITH cells AS (
    SELECT date_trunc('week', landing_date)::DATE AS week, column_name, value, count(*) AS n
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (product_id, category, store_id, channel, quantity))
    GROUP BY ALL
), sizes AS (
    SELECT date_trunc('week', landing_date)::DATE AS week, count(*) AS size FROM raw_orders GROUP BY ALL
), pairs AS (
    SELECT coalesce(a.week, b.week + 7) AS week, coalesce(a.column_name, b.column_name) AS column_name,
        coalesce(a.value, b.value) AS value, coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS earlier_n
    FROM cells a
    FULL JOIN cells b ON a.week = b.week + 7 AND a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value
), gains AS (
    SELECT pairs.week, column_name, value, this.size AS row_count, earlier.size AS earlier_rows,
        n * earlier.size - earlier_n * this.size AS scaled_gain
    FROM pairs
    JOIN sizes this ON this.week = pairs.week
    JOIN sizes earlier ON earlier.week = pairs.week - 7
)
SELECT week, column_name, row_count, earlier_rows,
    sum(greatest(scaled_gain, 0)) / (row_count * earlier_rows) AS drift,
    first(value ORDER BY scaled_gain DESC, value NULLS FIRST) AS rising_value,
    max(scaled_gain) / (row_count * earlier_rows) AS gain
FROM gains
GROUP BY week, column_name, row_count, earlier_rows
