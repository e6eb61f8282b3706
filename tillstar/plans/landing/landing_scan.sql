-- uses: landing_lines
SELECT
    fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS product_id, fields[4] AS product_name,
    fields[5] AS category, fields[6] AS store_id, fields[7] AS channel, fields[8] AS quantity,
    fields[9] AS unit_price, fields[10] AS order_date, file_path AS source_file
FROM landing_lines
WHERE line_no > 1
