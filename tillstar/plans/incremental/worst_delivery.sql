-- The date folder with the most quarantined rows.
-- uses: failed = quarantine_orders of landing_scan
SELECT split_part(source_file, '/', 2) AS folder FROM failed GROUP BY folder ORDER BY count(*) DESC, folder LIMIT 1
