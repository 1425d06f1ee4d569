-- The times, ids and prices of each picked file that cleaning cannot read and turns into null.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM raw_lines
    WHERE starts_with(file_path, 'raw_data/') AND ends_with(file_path, '.csv')
), cells AS (
    SELECT file_path, line_no, unnest(fields) AS v, generate_subscripts(fields, 1) AS field_no FROM split
), named AS (
    SELECT file_path, h.v AS column_name, d.line_no, d.v
    FROM cells h JOIN cells d USING (file_path, field_no)
    WHERE h.line_no = 1 AND d.line_no > 1 AND d.v <> ''
)
SELECT file_path, column_name, count(*) AS lost_values, min(line_no) AS first_line_no, min_by(v, line_no) AS first_text
FROM named
WHERE NOT CASE
    WHEN column_name IN ('product_id', 'category_id', 'user_id')
        THEN regexp_full_match(v, '-?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
    WHEN column_name = 'price' THEN regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
    WHEN column_name = 'event_time'
        THEN regexp_full_match(v, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?( UTC|Z)?')
            AND try_cast(regexp_replace(v, '( UTC|Z)$', '') AS TIMESTAMP) IS NOT NULL
END
GROUP BY file_path, column_name
