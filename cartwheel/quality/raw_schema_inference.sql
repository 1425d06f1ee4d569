-- The narrowest type that fits all values of each column in each picked file.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM raw_lines
    WHERE starts_with(file_path, 'raw_data/') AND ends_with(file_path, '.csv')
), cells AS (
    SELECT file_path, line_no, unnest(fields) AS v, generate_subscripts(fields, 1)::INT AS field_no FROM split
), readings AS (
    SELECT file_path, field_no, v,
        CASE WHEN regexp_full_match(v, '-?\d+') THEN try_cast(v AS INT) END AS as_int,
        CASE WHEN regexp_full_match(v, '-?\d+') THEN try_cast(v AS BIGINT) END AS as_bigint,
        CASE WHEN regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(v AS DOUBLE) END AS as_double,
        CASE WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?( UTC|Z)?')
            THEN try_cast(regexp_replace(v, '( UTC|Z)$', '') AS TIMESTAMP) END AS as_time
    FROM cells
    WHERE line_no > 1 AND v <> ''
)
SELECT file_path, field_no, h.v AS column_name, count(r.v) AS value_count,
    CASE count(r.v)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_bigint) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_time) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells h LEFT JOIN readings r USING (file_path, field_no)
WHERE h.line_no = 1
GROUP BY file_path, field_no, h.v
