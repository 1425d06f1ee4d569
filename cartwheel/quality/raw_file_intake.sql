-- Per delivered file: picked or not, header drift, and the file whose data lines it repeats.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM raw_lines
), files AS (
    SELECT file_path, min(drop_no) AS drop_no, any_value(fields) FILTER (line_no = 1) AS header,
        count(*) FILTER (line_no > 1 AND line <> '') AS data_lines,
        string_agg(line, chr(10) ORDER BY line_no) FILTER (line_no > 1 AND line <> '') AS content,
        ['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id',
            'user_session'] AS expected
    FROM split
    GROUP BY file_path
)
SELECT file_path, starts_with(file_path, 'raw_data/') AND ends_with(file_path, '.csv') AS picked, data_lines,
    CASE
        WHEN header IS NULL OR NOT list_has_all(header, expected) THEN 'missing_columns'
        WHEN len(header) > 9 THEN 'extra_columns'
        WHEN header <> expected THEN 'reordered'
        ELSE 'ok'
    END AS header_status,
    CASE WHEN data_lines > 0
        THEN nullif(first_value(file_path) OVER (PARTITION BY content ORDER BY drop_no, file_path), file_path)
    END AS copy_of
FROM files
