-- The lines of every order file that are not blank, numbered from 1 and split into fields.
SELECT file_path, line_no, line,
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
FROM (
    SELECT file_path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT file_path,
            list_filter(
                regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r\n|\r|\n'),
                lambda line: trim(line, ' ') <> ''
            ) AS lines
        FROM landing_files
        WHERE regexp_full_match(file_path, '[^/]*/date=[^/]*/channel=[^/]*/orders\.csv')
    )
)
