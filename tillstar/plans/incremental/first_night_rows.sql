-- uses: landing_scan, files_by_age
SELECT landing_scan.* FROM landing_scan JOIN files_by_age USING (source_file) WHERE age > 2
