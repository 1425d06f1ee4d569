-- Nulls, distinct values, the commonest value's rows and text width per drop and column.
WITH unsigned_zeros AS (
    SELECT * REPLACE (CASE WHEN price = 0 THEN 0 ELSE price END AS price) FROM landed_events
), cells AS (
    FROM (SELECT drop_no, COLUMNS(* EXCLUDE (drop_no))::VARCHAR FROM unsigned_zeros)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (drop_no))))
), counted AS (
    SELECT drop_no, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT drop_no, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count,
    coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    max(length(cell)::INT) FILTER (column_name IN ('event_type', 'brand', 'user_session')) AS max_length
FROM counted
GROUP BY ALL
