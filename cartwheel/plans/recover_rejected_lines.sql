-- The staged lines that do not fit the landing schema by position, but do in the order of their file's header.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM staged_lines
), layouts AS (
    SELECT file_path, list_transform(fields, lambda field: lower(field)) AS header, list_transform(
        ['event_time', 'event_type', 'product_id', 'category_id', 'brand', 'price', 'user_id', 'user_session'],
        lambda name: list_position(header, name)
    ) AS positions
    FROM split
    WHERE line_no = 1 AND len(fields) = 8
), records AS (
    SELECT file_path, line_no, positions,
        list_transform(fields, lambda field: CASE WHEN field NOT IN ('', 'NULL', 'null') THEN field END) AS texts
    FROM split JOIN layouts USING (file_path)
    WHERE line_no > 1 AND len(fields) = 8 AND list_count(positions) = 8
), readings AS (
    SELECT file_path, line_no, false AS by_header, texts AS f FROM records
    UNION ALL
    SELECT file_path, line_no, true, list_select(texts, positions) FROM records
), typed AS (
    SELECT file_path, line_no, by_header, f,
        CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?( UTC|Z)?')
            THEN try_cast(regexp_replace(f[1], '( UTC|Z)$', '') AS TIMESTAMP) END AS event_time,
        CASE WHEN length(f[2]) <= 50 THEN f[2] END AS event_type,
        CASE WHEN regexp_full_match(f[3], '-?\d+') THEN try_cast(f[3] AS BIGINT) END AS product_id,
        CASE WHEN regexp_full_match(f[4], '-?\d+') THEN try_cast(f[4] AS BIGINT) END AS category_id,
        CASE WHEN length(f[5]) <= 20 THEN f[5] END AS brand,
        CASE WHEN regexp_full_match(f[6], '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(f[6] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[7], '-?\d+') THEN try_cast(f[7] AS BIGINT) END AS user_id,
        f[8] AS user_session
    FROM readings
), fitting AS (
    SELECT * EXCLUDE (f)
    FROM typed
    WHERE list_transform(f, lambda text: text IS NULL) = [
        event_time IS NULL, event_type IS NULL, product_id IS NULL, category_id IS NULL,
        brand IS NULL, price IS NULL, user_id IS NULL, user_session IS NULL
    ]
)
SELECT * EXCLUDE (by_header)
FROM fitting ANTI JOIN (SELECT file_path, line_no FROM fitting WHERE NOT by_header) USING (file_path, line_no)
