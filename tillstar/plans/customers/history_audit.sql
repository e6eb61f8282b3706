-- uses: usable_periods, period_stretches
SELECT l.customer_id,
    count(*) AS periods,
    count(*) - count(u.period_id) AS unusable,
    count(*) FILTER (l.is_current IS DISTINCT FROM (l.valid_to IS NULL)::INT) AS wrong_flags,
    count(u.period_id) FILTER (u.valid_to IS NULL) AS open_periods,
    count(*) FILTER (EXISTS (
        FROM usable_periods o
        WHERE o.customer_id = u.customer_id AND o.period_id <> u.period_id
            AND o.valid_from <= u.last_day AND u.valid_from <= o.last_day
    )) AS overlapping_periods,
    (
        SELECT coalesce(sum(until - day + 1), 0)::BIGINT FROM period_stretches s
        WHERE s.customer_id = l.customer_id AND s.period_id IS NULL
    ) AS gap_days
FROM loyalty_periods l LEFT JOIN usable_periods u ON u.period_id = l.period_id
WHERE l.customer_id IS NOT NULL
GROUP BY l.customer_id
