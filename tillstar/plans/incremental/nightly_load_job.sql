-- uses: night_1 = stored_rows of first_night_rows, night_2 = stored_rows of second_night_rows
-- uses: night_3 = stored_rows of landing_scan
WITH copies AS (
    SELECT table_name, night, sum(now) AS now, sum(earlier) AS earlier
    FROM (
        SELECT *, 1 AS night, 1 AS now, 0 AS earlier FROM night_1
        UNION ALL SELECT *, 2, 0, 1 FROM night_1
        UNION ALL SELECT *, 2, 1, 0 FROM night_2
        UNION ALL SELECT *, 3, 0, 1 FROM night_2
        UNION ALL SELECT *, 3, 1, 0 FROM night_3
    )
    GROUP BY table_name, night, content
)
SELECT night, table_name,
    coalesce(sum(now), 0)::BIGINT AS row_count,
    sum(greatest(now - earlier, 0))::BIGINT AS added_rows,
    sum(greatest(earlier - now, 0))::BIGINT AS removed_rows
FROM unnest([1, 2, 3]) nights(night)
CROSS JOIN unnest(['staging', 'quarantine', 'dim_date', 'dim_store', 'dim_product', 'dim_customer', 'fact_sales'])
    names(table_name)
LEFT JOIN copies USING (night, table_name)
GROUP BY night, table_name
