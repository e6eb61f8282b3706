WITH expected AS (
    SELECT landing_channel, unnest(generate_series(
        (SELECT min(landing_date) FROM raw_orders), (SELECT max(landing_date) FROM raw_orders), INTERVAL 1 DAY
    ))::DATE AS landing_date
    FROM (SELECT DISTINCT landing_channel FROM raw_orders)
), sizes AS (
    SELECT e.landing_date, e.landing_channel, count(r.landing_date) AS row_count
    FROM expected e LEFT JOIN raw_orders r USING (landing_date, landing_channel)
    GROUP BY ALL
)
SELECT *,
    CASE WHEN row_count = 0 THEN 'missing'
         WHEN row_count < usual_rows / 2 THEN 'low'
         WHEN row_count > usual_rows * 2 THEN 'high'
         ELSE 'ok' END AS status
FROM (
    SELECT *, (
        SELECT median(p.row_count) FROM sizes p
        WHERE p.landing_channel = s.landing_channel AND s.landing_date - p.landing_date IN (7, 14, 21, 28)
    ) AS usual_rows
    FROM sizes s
)
