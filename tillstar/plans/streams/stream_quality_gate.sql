-- uses: passed = staging_orders of landing_scan, failed = quarantine_orders of landing_scan
SELECT 'staging' AS destination, *, NULL AS source_file FROM passed
UNION ALL
SELECT 'quarantine', * FROM failed
