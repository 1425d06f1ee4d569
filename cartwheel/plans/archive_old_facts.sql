-- Rows per table and load before and after archiving the facts from over 90 days before the last load.
WITH facts AS (
    SELECT f.*, coalesce(e.event_time < max(f.loaded_at) OVER () - INTERVAL 90 DAY, false) AS is_old
    FROM stored_fact_price f LEFT JOIN stored_dim_event e USING (event_id)
), placed AS (
    SELECT 'stored_fact_price' AS table_name, loaded_at, NOT is_old AS is_live, is_old AS is_archived FROM facts
    UNION ALL
    SELECT 'stored_dim_event', d.loaded_at, coalesce(NOT bool_and(is_old), true), bool_or(is_old)
    FROM stored_dim_event d LEFT JOIN facts USING (event_id) GROUP BY event_id, d.loaded_at
    UNION ALL
    SELECT 'stored_dim_user', d.loaded_at, coalesce(NOT bool_and(is_old), true), bool_or(is_old)
    FROM stored_dim_user d LEFT JOIN facts USING (user_sk) GROUP BY user_sk, d.loaded_at
)
SELECT table_name, loaded_at, count(*) AS rows_before, count(*) FILTER (is_live) AS rows_live,
    count(*) FILTER (is_archived) AS rows_archived
FROM placed
GROUP BY ALL
