WITH lines AS (
    SELECT
        l_orderkey IS NULL OR l_linenumber IS NULL OR l_partkey IS NULL OR l_suppkey IS NULL AS null_key,
        l_orderkey IS NOT NULL AND NOT EXISTS (FROM orders WHERE o_orderkey = l_orderkey) AS no_order,
        l_partkey IS NOT NULL AND NOT EXISTS (FROM part WHERE p_partkey = l_partkey) AS no_part,
        l_suppkey IS NOT NULL AND NOT EXISTS (FROM supplier WHERE s_suppkey = l_suppkey) AS no_supplier
    FROM lineitem
)
SELECT
    count(*) AS total,
    count(*) FILTER (null_key) AS null_key_rows,
    (SELECT count(*) FROM (SELECT 1 FROM lineitem GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1)) AS duplicate_keys,
    count(*) FILTER (no_order) AS orphan_orders,
    count(*) FILTER (no_part) AS orphan_parts,
    count(*) FILTER (no_supplier) AS orphan_suppliers,
    count(*) FILTER (NOT (null_key OR no_order OR no_part OR no_supplier)) AS passed,
    count(*) FILTER (null_key OR no_order OR no_part OR no_supplier) AS failed
FROM lines
