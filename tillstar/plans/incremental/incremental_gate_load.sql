-- uses: gated_orders
SELECT landing_date, landing_channel,
    CASE WHEN landing_date <= (SELECT max(landing_date) - 7 FROM raw_orders) THEN 1 ELSE 2 END AS load_no,
    count(*) FILTER (NOT dq_failed) AS staged_rows,
    count(*) FILTER (dq_failed) AS quarantined_rows
FROM gated_orders
GROUP BY landing_date, landing_channel
