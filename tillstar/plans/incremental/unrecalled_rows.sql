-- uses: landing_scan, worst_delivery
SELECT * FROM landing_scan WHERE split_part(source_file, '/', 2) NOT IN (FROM worst_delivery)
