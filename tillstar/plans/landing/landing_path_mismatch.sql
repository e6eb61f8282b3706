-- uses: landing_scan
SELECT folder_date, folder_channel,
    count(DISTINCT source_file) AS file_count,
    count(*) AS row_count,
    count(*) FILTER (channel <> folder_channel) AS other_channel_rows,
    count(*) FILTER (order_date <> folder_date) AS other_date_rows
FROM (
    SELECT *,
        regexp_extract(source_file, '^[^/]*/date=([^/]*)/', 1) AS folder_date,
        regexp_extract(source_file, '/channel=([^/]*)/orders\.csv$', 1) AS folder_channel
    FROM landing_scan
)
GROUP BY folder_date, folder_channel
