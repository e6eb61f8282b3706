-- uses: landing_lines
SELECT file_path,
    CASE WHEN NOT regexp_full_match(file_path, '[^/]*/date=[^/]*/channel=[^/]*/orders\.csv') THEN 'ignored'
         WHEN count(line) = 0 THEN 'empty'
         WHEN arg_min(line, line_no)
              <> 'order_id,customer_id,product_id,product_name,category,store_id,channel,quantity,unit_price,order_date'
              THEN 'bad_header'
         WHEN count(line) = 1 THEN 'no_rows'
         ELSE 'ok' END AS status,
    count(*) FILTER (line_no > 1) AS data_lines,
    count(*) FILTER (line_no > 1 AND len(fields) < 10) AS short_lines,
    count(*) FILTER (line_no > 1 AND len(fields) > 10) AS long_lines
FROM landing_files LEFT JOIN landing_lines USING (file_path)
GROUP BY file_path
