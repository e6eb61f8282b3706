-- The order files, each with the rank of its folder date from the greatest.
SELECT file_path AS source_file, dense_rank() OVER (ORDER BY split_part(file_path, '/', 2) DESC) AS age
FROM landing_files
WHERE regexp_full_match(file_path, '[^/]*/date=[^/]*/channel=[^/]*/orders\.csv')
